SELECT DISTINCT ON (fetch_id, symbol, bar_timestamp)
  fetch_id, fetched_at, symbol, bar_timestamp, open, high, low, close, adj_close, volume
FROM minute_bars
WHERE bar_timestamp >= TIMESTAMPTZ '2025-04-03 00:00:00+00' AND bar_timestamp < TIMESTAMPTZ '2025-04-04 00:00:00+00'
