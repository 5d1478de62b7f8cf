SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, ingested_at
FROM raw_ticks
