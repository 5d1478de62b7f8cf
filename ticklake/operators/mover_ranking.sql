SELECT *, CAST(row_number() OVER (PARTITION BY direction ORDER BY CASE WHEN direction = 'gainer' THEN -percent_change ELSE percent_change END, symbol) AS BIGINT) AS rank
FROM (
WITH s AS (
  SELECT upper(trim(symbol)) AS symbol, id, event_timestamp, price FROM raw_ticks
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY event_timestamp DESC, id) AS rn FROM s) WHERE rn = 1
), base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY symbol
      ORDER BY (event_timestamp <= TIMESTAMPTZ '2025-03-20 23:00:00+00') DESC,
               CASE WHEN event_timestamp <= TIMESTAMPTZ '2025-03-20 23:00:00+00'
                    THEN epoch_us(event_timestamp) ELSE -epoch_us(event_timestamp) END DESC, id) AS rn
    FROM s) WHERE rn = 1
), c AS (
  SELECT l.symbol, l.event_timestamp AS latest_timestamp, b.event_timestamp AS baseline_timestamp,
         l.price AS latest_price, b.price AS baseline_price,
         CAST(l.price - b.price AS DECIMAL(11,2)) AS price_change,
         CAST((l.price - b.price) * 100 AS HUGEINT) AS dc, CAST(b.price * 100 AS HUGEINT) AS bc
  FROM latest l JOIN base b USING (symbol)
), p AS (
  SELECT * EXCLUDE (dc, bc),
    CASE WHEN bc = 0 THEN NULL ELSE
      CAST(CAST(sign(dc) * sign(bc) * ((2 * abs(10000 * dc) + abs(bc)) // (2 * abs(bc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
    END AS percent_change
  FROM c
)
SELECT *, CASE WHEN percent_change >= 0 THEN 'gainer' WHEN percent_change < 0 THEN 'loser' END AS direction
FROM p
) WHERE percent_change IS NOT NULL
