WITH long AS MATERIALIZED (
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
), ranges AS (
  SELECT symbol, bar_timestamp, CASE WHEN abs(low) < 1e15 THEN TRY_CAST(printf('%.2f', low) AS DECIMAL(10,2)) END AS low, CASE WHEN abs(high) < 1e15 THEN TRY_CAST(printf('%.2f', high) AS DECIMAL(10,2)) END AS high FROM history
), checked AS (
  SELECT CAST(t.event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, upper(trim(t.symbol)) AS symbol,
    CASE WHEN r.low IS NULL THEN NULL WHEN t.price < r.low THEN 100 * CAST(r.low - t.price AS DOUBLE) / r.low
      WHEN t.price > r.high THEN 100 * CAST(t.price - r.high AS DOUBLE) / r.high ELSE 0 END AS deviation
  FROM raw_ticks t LEFT JOIN ranges r
    ON r.symbol = upper(trim(t.symbol)) AND r.bar_timestamp = date_trunc('minute', t.event_timestamp) AND r.low > 0 AND r.low <= r.high
)
SELECT day, symbol, count(*) AS ticks, count(deviation) AS checked, count(*) FILTER (deviation > 0) AS outside,
  median(deviation) AS median_deviation, max(deviation) AS max_deviation
FROM checked GROUP BY ALL
