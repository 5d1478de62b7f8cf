WITH recs AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", kafka_timestamp, value FROM tick_messages
), j AS (
  SELECT *, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS v FROM recs
), t AS (
  SELECT *, json_type(v) AS vt,
    json_type(v, '$.symbol') AS t_sym, json_type(v, '$.price') AS t_pr,
    json_type(v, '$.volume') AS t_vol, json_type(v, '$.timestamp') AS t_ts,
    v->>'$.symbol' AS x_sym, v->>'$.price' AS x_pr, v->>'$.volume' AS x_vol, v->>'$.timestamp' AS x_ts
  FROM j
), d AS (
  SELECT "partition", "offset", kafka_timestamp, value,
    coalesce(vt = 'OBJECT', false) AS is_object,
    (t_sym IS NULL OR t_sym = 'NULL' OR t_pr IS NULL OR t_pr = 'NULL'
     OR t_vol IS NULL OR t_vol = 'NULL' OR t_ts IS NULL OR t_ts = 'NULL') AS missing,
    CASE WHEN t_sym = 'VARCHAR' THEN x_sym END AS symbol_raw,
    CASE WHEN t_ts = 'VARCHAR' THEN x_ts END AS timestamp_raw,
    CASE WHEN t_pr IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(x_pr AS DOUBLE) END AS price_raw,
    CASE WHEN t_vol IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(x_vol AS DOUBLE) END AS volume_raw
  FROM t
), c AS (
  SELECT *,
    upper(symbol_raw) AS sym,
    CASE WHEN price_raw IS NOT NULL AND NOT isnan(price_raw) AND abs(price_raw) < 1e15
         THEN CAST(printf('%.2f', price_raw) AS DECIMAL(18,2)) END AS p18,
    CASE WHEN volume_raw IS NOT NULL AND NOT isnan(volume_raw) AND abs(volume_raw) < 9.2e18
         THEN CAST(trunc(volume_raw) AS BIGINT) END AS vol,
    CASE WHEN regexp_matches(timestamp_raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
              AND substr(timestamp_raw, 1, 4) <> '0000' AND substr(timestamp_raw, 12, 2) <= '23'
              AND substr(timestamp_raw, 15, 2) <= '59' AND substr(timestamp_raw, 18, 2) <= '59'
         THEN TRY_CAST(CASE WHEN regexp_matches(timestamp_raw, '(Z|[+-]\d{2}:\d{2})$') THEN timestamp_raw
                            ELSE timestamp_raw || 'Z' END AS TIMESTAMPTZ) END AS ts
  FROM d
), k AS (
  SELECT *, CASE
    WHEN NOT is_object THEN 'malformed'
    WHEN missing THEN 'missing_field'
    WHEN symbol_raw IS NULL OR timestamp_raw IS NULL OR price_raw IS NULL OR volume_raw IS NULL THEN 'bad_type'
    WHEN isnan(price_raw) OR isnan(volume_raw) OR isinf(price_raw) OR vol IS NULL THEN 'bad_number'
    WHEN ts IS NULL THEN 'bad_timestamp'
    WHEN length(sym) > 10 THEN 'symbol_too_long'
    WHEN p18 IS NULL OR abs(p18) >= 100000000 THEN 'price_out_of_range'
  END AS reason
  FROM c
), valid AS (
  SELECT * FROM k WHERE reason IS NULL
), long AS MATERIALIZED (
SELECT fetch_id, fetched_at, 'KVRA' AS symbol, bar_timestamp, KVRA.open AS open, KVRA.high AS high, KVRA.low AS low, KVRA.close AS close, KVRA.adj_close AS adj_close, KVRA.volume AS volume FROM bar_frames WHERE KVRA IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'MOXL' AS symbol, bar_timestamp, MOXL.open AS open, MOXL.high AS high, MOXL.low AS low, MOXL.close AS close, MOXL.adj_close AS adj_close, MOXL.volume AS volume FROM bar_frames WHERE MOXL IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'TEHN' AS symbol, bar_timestamp, TEHN.open AS open, TEHN.high AS high, TEHN.low AS low, TEHN.close AS close, TEHN.adj_close AS adj_close, TEHN.volume AS volume FROM bar_frames WHERE TEHN IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'BRIQ' AS symbol, bar_timestamp, BRIQ.open AS open, BRIQ.high AS high, BRIQ.low AS low, BRIQ.close AS close, BRIQ.adj_close AS adj_close, BRIQ.volume AS volume FROM bar_frames WHERE BRIQ IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'ZOLT' AS symbol, bar_timestamp, ZOLT.open AS open, ZOLT.high AS high, ZOLT.low AS low, ZOLT.close AS close, ZOLT.adj_close AS adj_close, ZOLT.volume AS volume FROM bar_frames WHERE ZOLT IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'PANX' AS symbol, bar_timestamp, PANX.open AS open, PANX.high AS high, PANX.low AS low, PANX.close AS close, PANX.adj_close AS adj_close, PANX.volume AS volume FROM bar_frames WHERE PANX IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'WYDE' AS symbol, bar_timestamp, WYDE.open AS open, WYDE.high AS high, WYDE.low AS low, WYDE.close AS close, WYDE.adj_close AS adj_close, WYDE.volume AS volume FROM bar_frames WHERE WYDE IS NOT NULL
UNION ALL
SELECT fetch_id, fetched_at, 'QUBE' AS symbol, bar_timestamp, QUBE.open AS open, QUBE.high AS high, QUBE.low AS low, QUBE.close AS close, QUBE.adj_close AS adj_close, QUBE.volume AS volume FROM bar_frames WHERE QUBE IS NOT NULL
), reports AS (
  SELECT *, 1 AS source FROM minute_bars UNION ALL BY NAME SELECT *, 0 AS source FROM long
), real AS (
  SELECT symbol, bar_timestamp, CASE WHEN NOT isnan(open) THEN open END AS open, CASE WHEN NOT isnan(high) THEN high END AS high, CASE WHEN NOT isnan(low) THEN low END AS low, CASE WHEN NOT isnan(close) THEN close END AS close, CASE WHEN NOT isnan(adj_close) THEN adj_close END AS adj_close, CASE WHEN NOT isnan(volume) THEN volume END AS volume, fetch_id, fetched_at, source
  FROM reports WHERE NOT ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low)) AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close)) AND (volume IS NULL OR isnan(volume)))
), history AS (
  SELECT DISTINCT ON (symbol, bar_timestamp) symbol, bar_timestamp, open, high, low, close, adj_close, volume, fetch_id, fetched_at
  FROM real
  ORDER BY symbol, bar_timestamp, fetched_at DESC, fetch_id DESC, source DESC
), stored AS (
  SELECT upper(trim(symbol)) AS symbol, event_timestamp FROM raw_ticks
  UNION ALL SELECT upper(trim(sym)), ts FROM valid
), found AS (
  SELECT symbol, bar_timestamp AS event_timestamp, CASE WHEN abs(close) < 1e15 THEN TRY_CAST(printf('%.2f', close) AS DECIMAL(10,2)) END AS price,
    TRY_CAST(trunc(volume) AS BIGINT) AS volume, strftime(bar_timestamp AT TIME ZONE 'UTC', '%Y_%m') AS event_month
  FROM history
  WHERE volume > 0 AND length(symbol) <= 10 AND symbol IN (SELECT DISTINCT symbol FROM (SELECT upper(trim(unnest(string_split(symbols, ',')), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))) AS symbol FROM watchlists WHERE list_name = 'default' AND symbols IS NOT NULL) WHERE symbol <> '')
)
SELECT * FROM found f
WHERE price IS NOT NULL AND volume IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.symbol = f.symbol AND date_trunc('minute', s.event_timestamp) = f.event_timestamp)
