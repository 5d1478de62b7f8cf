SELECT id, 'symbol' AS column_name FROM raw_ticks WHERE symbol IS NULL
UNION ALL SELECT id, 'price' FROM raw_ticks WHERE price IS NULL
UNION ALL SELECT id, 'event_timestamp' FROM raw_ticks WHERE event_timestamp IS NULL
