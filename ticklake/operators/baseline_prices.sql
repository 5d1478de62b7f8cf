SELECT symbol, id, event_timestamp AS baseline_timestamp, price AS baseline_price
FROM (
  SELECT upper(trim(symbol)) AS symbol, id, event_timestamp, price,
         row_number() OVER (
           PARTITION BY upper(trim(symbol))
           ORDER BY (event_timestamp <= TIMESTAMPTZ '2025-03-20 23:00:00+00') DESC,
                    CASE WHEN event_timestamp <= TIMESTAMPTZ '2025-03-20 23:00:00+00'
                         THEN epoch_us(event_timestamp) ELSE -epoch_us(event_timestamp) END DESC,
                    id ASC) AS rn
  FROM raw_ticks
) WHERE rn = 1
