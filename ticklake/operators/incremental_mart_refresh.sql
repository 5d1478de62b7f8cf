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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sym, ts ORDER BY "partition", "offset") AS rn,
         EXISTS (SELECT 1 FROM raw_ticks r WHERE r.symbol = valid.sym AND r.event_timestamp = valid.ts) AS known
  FROM valid
), winners AS (
  SELECT * FROM ranked WHERE rn = 1 AND NOT known
), outcomes AS (
  SELECT k."partition", k."offset",
    CASE WHEN k.reason IS NOT NULL THEN 'rejected' WHEN w."offset" IS NOT NULL THEN 'stored' ELSE 'duplicate' END AS outcome,
    CASE WHEN k.reason IS NULL THEN k.sym END AS symbol,
    CASE WHEN k.reason IS NULL THEN k.ts END AS event_timestamp
  FROM k LEFT JOIN winners w ON w."partition" = k."partition" AND w."offset" = k."offset"
), grown AS (
  SELECT id, symbol, price, volume, event_timestamp, event_month FROM raw_ticks
  UNION ALL
  SELECT CAST("partition" AS BIGINT) * 281474976710656 + "offset", sym, CAST(p18 AS DECIMAL(10,2)), vol, ts,
         strftime(timezone('UTC', ts), '%Y_%m') FROM winners
),
old AS (
  SELECT id, symbol, event_timestamp, price, volume,
    CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // (2 * n5)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_5m,
    CAST(CAST(sign(s15) * ((2 * abs(s15) + n15) // (2 * n15)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_15m,
    CAST(CAST(sign(tot) * ((2 * abs(100 * tot) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS average_volume_last_hour,
    CASE WHEN tot = 0 THEN NULL ELSE
      CAST(CAST(sign(volume) * sign(tot) * ((2 * abs(100 * volume * n) + abs(tot)) // (2 * abs(tot))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2))
    END AS spike_ratio,
    CAST(volume AS HUGEINT) * n > 2 * tot AS is_volume_spike
  FROM (
    SELECT *,
      sum(c) OVER five AS s5, count(*) OVER five AS n5, sum(c) OVER fifteen AS s15, count(*) OVER fifteen AS n15,
      sum(CAST(volume AS HUGEINT)) OVER hour AS tot, count(*) OVER hour AS n
    FROM (SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, CAST(price * 100 AS HUGEINT) AS c, epoch_us(event_timestamp) AS t FROM raw_ticks)
    WINDOW five AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
      fifteen AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW),
      hour AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
  )
), now AS (
  SELECT id, symbol, event_timestamp, price, volume,
    CAST(CAST(sign(s5) * ((2 * abs(s5) + n5) // (2 * n5)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_5m,
    CAST(CAST(sign(s15) * ((2 * abs(s15) + n15) // (2 * n15)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS moving_average_15m,
    CAST(CAST(sign(tot) * ((2 * abs(100 * tot) + n) // (2 * n)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2)) AS average_volume_last_hour,
    CASE WHEN tot = 0 THEN NULL ELSE
      CAST(CAST(sign(volume) * sign(tot) * ((2 * abs(100 * volume * n) + abs(tot)) // (2 * abs(tot))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(21,2))
    END AS spike_ratio,
    CAST(volume AS HUGEINT) * n > 2 * tot AS is_volume_spike
  FROM (
    SELECT *,
      sum(c) OVER five AS s5, count(*) OVER five AS n5, sum(c) OVER fifteen AS s15, count(*) OVER fifteen AS n15,
      sum(CAST(volume AS HUGEINT)) OVER hour AS tot, count(*) OVER hour AS n
    FROM (SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, CAST(price * 100 AS HUGEINT) AS c, epoch_us(event_timestamp) AS t FROM grown)
    WINDOW five AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW),
      fifteen AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 900000000 PRECEDING AND CURRENT ROW),
      hour AS (PARTITION BY symbol ORDER BY t RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
  )
)
SELECT now.id, now.symbol, now.event_timestamp, CASE WHEN old.id IS NULL THEN 'new' ELSE 'changed' END AS change,
  now.price AS actual_price, now.volume, now.moving_average_5m, now.moving_average_15m, now.average_volume_last_hour, now.spike_ratio, now.is_volume_spike
FROM now LEFT JOIN old USING (id)
WHERE old.id IS NULL OR (now.moving_average_5m, now.moving_average_15m, now.average_volume_last_hour, now.spike_ratio, now.is_volume_spike) IS DISTINCT FROM (old.moving_average_5m, old.moving_average_15m, old.average_volume_last_hour, old.spike_ratio, old.is_volume_spike)
