WITH averages AS (
WITH s AS (
  SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp,
         CAST(price * 100 AS HUGEINT) AS c, epoch_us(event_timestamp) AS t
  FROM raw_ticks
), w AS (
  SELECT *,
    sum(c) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS s5,
    count(*) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW) AS n5,
    sum(c) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW) AS s15,
    count(*) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW) AS n15
  FROM s
)
SELECT id, symbol, event_timestamp, price AS actual_price,
  CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // (2 * n5)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_5m,
  CAST(CAST(sign(s15) * ((2 * abs(s15) + n15) // (2 * n15)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_15m,
  volume
FROM w
), points AS (
  SELECT DISTINCT symbol, event_timestamp, moving_average_5m, moving_average_15m, moving_average_5m > moving_average_15m AS above
  FROM averages WHERE moving_average_5m <> moving_average_15m
), steps AS (
  SELECT *, lag(above) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS before FROM points
)
SELECT symbol, event_timestamp, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, moving_average_5m, moving_average_15m
FROM steps WHERE before <> above
