WITH steps AS (
  SELECT event_timestamp AS t, lead(event_timestamp) OVER (ORDER BY event_timestamp) AS n FROM (SELECT DISTINCT event_timestamp FROM raw_ticks)
), traded AS (
  SELECT DISTINCT bar_timestamp AS m FROM minute_bars WHERE volume > 0 AND NOT isnan(volume)
)
SELECT t AS last_tick_at, n AS next_tick_at, epoch_us(n - t) / 1e6 AS gap_seconds, (SELECT count(*) FROM traded WHERE m > t AND m < n) AS missed_minutes
FROM steps WHERE n - t > INTERVAL 5 MINUTE
