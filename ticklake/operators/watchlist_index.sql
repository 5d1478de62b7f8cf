WITH closes AS (
  SELECT upper(trim(symbol)) AS symbol, date_trunc('minute', event_timestamp) AS minute, arg_max(price, (event_timestamp, -id)) AS price
  FROM raw_ticks WHERE price > 0 AND upper(trim(symbol)) IN (SELECT DISTINCT symbol FROM (SELECT upper(trim(unnest(string_split(symbols, ',')), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS symbol FROM watchlists WHERE list_name = 'default' AND symbols IS NOT NULL) WHERE symbol <> '')
  GROUP BY ALL
), base AS (
  SELECT max(first) AS minute FROM (SELECT min(minute) AS first FROM closes GROUP BY symbol)
), minutes AS (
  SELECT minute, count(*) AS updated FROM closes WHERE minute >= (SELECT minute FROM base) GROUP BY minute
), grid AS (
  SELECT m.minute, m.updated, s.symbol FROM minutes m, (SELECT DISTINCT symbol FROM closes) s
), prices AS (
  SELECT g.minute, g.updated, g.symbol, c.price FROM grid g ASOF JOIN closes c ON g.symbol = c.symbol AND g.minute >= c.minute
), starts AS (
  SELECT symbol, arg_max(price, minute) AS price FROM closes WHERE minute <= (SELECT minute FROM base) GROUP BY symbol
)
SELECT minute, 100 * avg(CAST(p.price AS DOUBLE) / s.price) AS index_value, updated
FROM prices p JOIN starts s USING (symbol) GROUP BY minute, updated
