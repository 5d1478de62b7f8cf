SELECT symbol, CAST(count(*) FILTER (WHERE is_volume_spike) AS DOUBLE) AS spike_count FROM (
WITH s AS (
  SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, epoch_us(event_timestamp) AS t
  FROM raw_ticks
), w AS (
  SELECT *,
    count(*) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS n,
    sum(CAST(volume AS HUGEINT)) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS tot
  FROM s
)
SELECT id, symbol, event_timestamp, price, volume,
  CAST(CAST(sign(tot) * ((2 * abs(100 * tot) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS average_volume_last_hour,
  CASE WHEN tot = 0 THEN NULL ELSE
    CAST(CAST(sign(volume) * sign(tot) * ((2 * abs(100 * volume * n) + abs(tot)) // (2 * abs(tot))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2))
  END AS spike_ratio,
  CAST(volume AS HUGEINT) * n > 2 * tot AS is_volume_spike
FROM w
) WHERE event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
GROUP BY symbol ORDER BY spike_count DESC, symbol
