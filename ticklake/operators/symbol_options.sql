SELECT DISTINCT upper(trim(symbol)) AS __text, upper(trim(symbol)) AS __value FROM raw_ticks ORDER BY __text
