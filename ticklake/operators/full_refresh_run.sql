SELECT 'refresh' AS step, 'pass' AS status, CAST(0 AS BIGINT) AS failures
UNION ALL
SELECT "check", status, failures FROM (
WITH s AS (SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp FROM raw_ticks),
accepted AS (
  SELECT DISTINCT symbol FROM (
    SELECT upper(trim(unnest(string_split(symbols, ',')), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS symbol
    FROM watchlists WHERE list_name = 'default' AND symbols IS NOT NULL
  ) WHERE symbol <> ''
), f AS (
  SELECT 'unique_id' AS "check", 'id' AS "column",
         (SELECT count(*) FROM (SELECT id FROM s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'not_null_symbol', 'symbol', (SELECT count(*) FROM s WHERE symbol IS NULL)
  UNION ALL SELECT 'not_null_price', 'price', (SELECT count(*) FROM s WHERE price IS NULL)
  UNION ALL SELECT 'not_null_event_timestamp', 'event_timestamp', (SELECT count(*) FROM s WHERE event_timestamp IS NULL)
  UNION ALL SELECT 'accepted_values_symbol', 'symbol',
         (SELECT count(DISTINCT symbol) FROM s WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM accepted))
  UNION ALL SELECT 'positive_price', 'price', (SELECT count(*) FROM s WHERE price IS NULL OR price <= 0)
  UNION ALL SELECT 'positive_volume', 'volume', (SELECT count(*) FROM s WHERE volume IS NULL OR volume <= 0)
)
SELECT "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM f
)
