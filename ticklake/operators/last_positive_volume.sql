WITH b AS (SELECT DISTINCT ON (fetch_id, symbol, bar_timestamp) * FROM minute_bars),
g AS (SELECT DISTINCT fetch_id, symbol FROM b),
p AS (
  SELECT fetch_id, symbol, bar_timestamp, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY bar_timestamp DESC) AS rn
    FROM b WHERE volume IS NOT NULL AND NOT isnan(volume) AND volume > 0
  ) WHERE rn = 1
)
SELECT g.fetch_id, g.symbol, p.bar_timestamp, p.volume FROM g LEFT JOIN p USING (fetch_id, symbol)
