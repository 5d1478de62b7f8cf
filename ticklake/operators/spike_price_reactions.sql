WITH events AS (
WITH s AS (
  SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, epoch_us(event_timestamp) AS t
  FROM raw_ticks
), w AS (
  SELECT *,
    count(*) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS n,
    sum(CAST(volume AS HUGEINT)) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS tot
  FROM s
)
SELECT * EXCLUDE (is_volume_spike) FROM (SELECT id, symbol, event_timestamp, price, volume,
  CAST(CAST(sign(tot) * ((2 * abs(100 * tot) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS average_volume_last_hour,
  CASE WHEN tot = 0 THEN NULL ELSE
    CAST(CAST(sign(volume) * sign(tot) * ((2 * abs(100 * volume * n) + abs(tot)) // (2 * abs(tot))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2))
  END AS spike_ratio,
  CAST(volume AS HUGEINT) * n > 2 * tot AS is_volume_spike
FROM w
) WHERE is_volume_spike
), staged AS (
  SELECT id, upper(trim(symbol)) AS symbol, price, event_timestamp FROM raw_ticks
), later AS (
  SELECT e.id, e.symbol, e.event_timestamp, e.price,
    (SELECT arg_max(price, (s.event_timestamp, -s.id)) FROM staged s
    WHERE s.symbol = e.symbol AND s.event_timestamp > e.event_timestamp AND s.event_timestamp <= e.event_timestamp + INTERVAL 5 MINUTE) AS later_5m,
    (SELECT arg_max(price, (s.event_timestamp, -s.id)) FROM staged s
    WHERE s.symbol = e.symbol AND s.event_timestamp > e.event_timestamp AND s.event_timestamp <= e.event_timestamp + INTERVAL 15 MINUTE) AS later_15m,
    (SELECT arg_max(price, (s.event_timestamp, -s.id)) FROM staged s
    WHERE s.symbol = e.symbol AND s.event_timestamp > e.event_timestamp AND s.event_timestamp <= e.event_timestamp + INTERVAL 1 HOUR) AS later_1h
  FROM events e
)
SELECT id, symbol, event_timestamp, price,
  CASE WHEN price <> 0 THEN CAST(CAST(sign(later_5m - price) * sign(price) * ((CAST(2000000 * abs(later_5m - price) AS HUGEINT) + CAST(100 * abs(price) AS HUGEINT))
    // CAST(200 * abs(price) AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS change_5m,
  CASE WHEN price <> 0 THEN CAST(CAST(sign(later_15m - price) * sign(price) * ((CAST(2000000 * abs(later_15m - price) AS HUGEINT) + CAST(100 * abs(price) AS HUGEINT))
    // CAST(200 * abs(price) AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS change_15m,
  CASE WHEN price <> 0 THEN CAST(CAST(sign(later_1h - price) * sign(price) * ((CAST(2000000 * abs(later_1h - price) AS HUGEINT) + CAST(100 * abs(price) AS HUGEINT))
    // CAST(200 * abs(price) AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS change_1h
FROM later
