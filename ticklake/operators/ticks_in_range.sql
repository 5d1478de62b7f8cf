SELECT id, upper(trim(symbol)) AS symbol, price, volume, event_timestamp, ingested_at
FROM raw_ticks
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
