SELECT event_timestamp AS time, upper(trim(symbol)) AS metric, CAST(price AS DOUBLE) AS value
FROM raw_ticks
WHERE event_timestamp BETWEEN TIMESTAMPTZ '2025-02-24 00:00:00+00' AND TIMESTAMPTZ '2025-03-06 23:59:59.999999+00'
ORDER BY time, metric, value
