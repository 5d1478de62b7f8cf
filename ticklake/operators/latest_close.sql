WITH b AS (SELECT DISTINCT ON (fetch_id, symbol, bar_timestamp) * FROM minute_bars)
SELECT fetch_id, symbol, bar_timestamp, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY bar_timestamp DESC) AS rn
  FROM b WHERE NOT ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low)) AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close)) AND (volume IS NULL OR isnan(volume)))
) WHERE rn = 1
