WITH b AS (SELECT DISTINCT ON (fetch_id, symbol, bar_timestamp) * FROM minute_bars WHERE symbol IN (SELECT DISTINCT symbol FROM (SELECT upper(trim(unnest(string_split(symbols, ',')), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS symbol FROM watchlists WHERE list_name = 'default' AND symbols IS NOT NULL) WHERE symbol <> '')),
g AS (SELECT fetch_id, symbol, max(fetched_at) AS fetched_at FROM b GROUP BY 1, 2),
l AS (SELECT fetch_id, symbol, close FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY bar_timestamp DESC) AS rn FROM b WHERE NOT ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low)) AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close)) AND (volume IS NULL OR isnan(volume)))) WHERE rn = 1),
v AS (SELECT fetch_id, symbol, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, symbol ORDER BY bar_timestamp DESC) AS rn
  FROM b WHERE volume IS NOT NULL AND NOT isnan(volume) AND volume > 0) WHERE rn = 1),
c AS (
  SELECT g.fetch_id, g.symbol, g.fetched_at,
         l.fetch_id IS NOT NULL AS has_bar,
         CASE WHEN l.close IS NULL OR isnan(l.close) THEN NULL ELSE CAST(printf('%.2f', l.close) AS DECIMAL(10,2)) END AS price,
         CAST(trunc(v.volume) AS BIGINT) AS volume
  FROM g LEFT JOIN l USING (fetch_id, symbol) LEFT JOIN v USING (fetch_id, symbol)
)
SELECT fetch_id, symbol AS key,
  CAST(json_object('symbol', symbol, 'price', CAST(price AS DOUBLE), 'volume', volume, 'timestamp', strftime(timezone('UTC', fetched_at), '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us(fetched_at) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(fetched_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END || 'Z') AS VARCHAR) AS value
FROM c
WHERE has_bar AND price IS NOT NULL AND volume IS NOT NULL
