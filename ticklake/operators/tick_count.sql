SELECT count(*) AS ticks FROM raw_ticks
