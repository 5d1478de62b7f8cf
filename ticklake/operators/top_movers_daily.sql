WITH s AS (
  SELECT upper(trim(symbol)) AS symbol, id, event_timestamp, price FROM raw_ticks
), days AS (
  SELECT DISTINCT CAST(timezone('UTC', event_timestamp) AS DATE) AS d FROM s
), cutoffs AS (
  SELECT d, timezone('UTC', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)) AS as_of,
            timezone('UTC', CAST(d + INTERVAL 23 HOUR AS TIMESTAMP)) AS target
  FROM days
), seen AS (
  SELECT a.d, a.target, s.* FROM cutoffs a JOIN s ON s.event_timestamp <= a.as_of
), latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY d, symbol ORDER BY event_timestamp DESC, id) AS rn FROM seen) WHERE rn = 1
), base AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY d, symbol
      ORDER BY (event_timestamp <= target) DESC,
               CASE WHEN event_timestamp <= target THEN epoch_us(event_timestamp) ELSE -epoch_us(event_timestamp) END DESC,
               id) AS rn
    FROM seen) WHERE rn = 1
), c AS (
  SELECT l.d, l.symbol, l.event_timestamp AS latest_timestamp, b.event_timestamp AS baseline_timestamp,
         l.price AS latest_price, b.price AS baseline_price,
         CAST(l.price - b.price AS DECIMAL(11,2)) AS price_change,
         CAST((l.price - b.price) * 100 AS HUGEINT) AS dc, CAST(b.price * 100 AS HUGEINT) AS bc
  FROM latest l JOIN base b USING (d, symbol)
), p AS (
  SELECT * EXCLUDE (dc, bc),
    CAST(CAST(sign(dc) * sign(bc) * ((2 * abs(10000 * dc) + abs(bc)) // (2 * abs(bc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS percent_change
  FROM c WHERE bc <> 0
), r AS (
  SELECT *, CASE WHEN percent_change >= 0 THEN 'gainer' ELSE 'loser' END AS direction FROM p
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY d, direction ORDER BY
           CASE WHEN direction = 'gainer' THEN -percent_change ELSE percent_change END, symbol) AS BIGINT) AS rank
  FROM r
)
SELECT d AS as_of_date, symbol, latest_timestamp, baseline_timestamp, latest_price, baseline_price,
       price_change, percent_change, direction, rank
FROM k WHERE rank <= 5
