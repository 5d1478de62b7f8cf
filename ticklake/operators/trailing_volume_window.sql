WITH s AS (
  SELECT id, upper(trim(symbol)) AS symbol, volume, event_timestamp, epoch_us(event_timestamp) AS t
  FROM raw_ticks
)
SELECT id, symbol, event_timestamp,
  count(*) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS frame_ticks,
  CAST(sum(CAST(volume AS HUGEINT)) OVER (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS frame_volume
FROM s
