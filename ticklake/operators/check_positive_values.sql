SELECT id, 'price' AS column_name, CAST(price AS DECIMAL(20,2)) AS value FROM raw_ticks WHERE price IS NULL OR price <= 0
UNION ALL
SELECT id, 'volume', CAST(volume AS DECIMAL(20,2)) FROM raw_ticks WHERE volume IS NULL OR volume <= 0
