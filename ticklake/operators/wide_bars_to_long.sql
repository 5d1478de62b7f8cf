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
