SELECT time, metric, value FROM (
  SELECT event_timestamp AS time, 1 AS o, 'Actual Price' AS metric, CAST(actual_price AS DOUBLE) AS value FROM (WITH s AS (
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
  ) mm WHERE symbol = 'KVRA' AND event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
  UNION ALL SELECT event_timestamp, 2, 'Moving Average 5m', CAST(moving_average_5m AS DOUBLE) FROM (WITH s AS (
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
  ) mm WHERE symbol = 'KVRA' AND event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
  UNION ALL SELECT event_timestamp, 3, 'Moving Average 15m', CAST(moving_average_15m AS DOUBLE) FROM (WITH s AS (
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
  ) mm WHERE symbol = 'KVRA' AND event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
) ORDER BY time, o
