SELECT fetch_id, fetched_at, symbol, bar_timestamp, open, high, low, close, adj_close, volume
FROM minute_bars WHERE NOT ((open IS NULL OR isnan(open)) AND (high IS NULL OR isnan(high)) AND (low IS NULL OR isnan(low)) AND (close IS NULL OR isnan(close)) AND (adj_close IS NULL OR isnan(adj_close)) AND (volume IS NULL OR isnan(volume)))
