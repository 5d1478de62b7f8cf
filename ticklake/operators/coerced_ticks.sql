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
)
SELECT "partition", "offset", sym AS symbol, CAST(p18 AS DECIMAL(10,2)) AS price, vol AS volume, ts AS event_timestamp
FROM k WHERE reason IS NULL
