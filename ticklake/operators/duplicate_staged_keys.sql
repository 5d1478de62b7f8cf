SELECT upper(trim(symbol)) AS symbol, event_timestamp, count(*) AS n, list(id ORDER BY id) AS ids,
       min(price) <> max(price) AS prices_differ
FROM raw_ticks GROUP BY 1, 2 HAVING count(*) > 1
