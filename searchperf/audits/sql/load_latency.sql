WITH delays AS (
    SELECT site_id, date_trunc('month', data_date)::DATE AS month_start,
           date_diff('second', (data_date + 2) + TIME '08:45:00', min(updated_at)) AS delay
    FROM progress_log WHERE is_date_completed AND data_date IS NOT NULL AND updated_at IS NOT NULL
    GROUP BY site_id, data_date
)
SELECT site_id, month_start, count(*) AS completed_days, count(*) FILTER (delay > 10800) AS late_days,
       min(delay) FILTER (covered >= 0.5) AS median_seconds, min(delay) FILTER (covered >= 0.95) AS p95_seconds,
       max(delay) AS max_seconds
FROM (SELECT *, cume_dist() OVER (PARTITION BY site_id, month_start ORDER BY delay) AS covered FROM delays)
GROUP BY ALL
