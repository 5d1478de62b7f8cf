SELECT id, count(*) AS n FROM raw_ticks WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
