SELECT symbol, id, event_timestamp AS latest_timestamp, price AS latest_price
FROM (
  SELECT upper(trim(symbol)) AS symbol, id, event_timestamp, price,
         row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY event_timestamp DESC, id ASC) AS rn
  FROM raw_ticks
) WHERE rn = 1
