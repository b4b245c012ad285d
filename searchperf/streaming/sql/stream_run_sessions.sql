WITH flagged AS (
    SELECT *, updated_at > lag(updated_at) OVER (PARTITION BY site_id ORDER BY updated_at) + INTERVAL 90 MINUTE AS opens
    FROM progress_log WHERE updated_at IS NOT NULL
)
SELECT site_id, min(updated_at) AS run_start, max(updated_at) AS run_end, count(*) AS log_rows,
       count(DISTINCT data_date) FILTER (is_date_completed) AS completed_dates,
       run_end > run_start + INTERVAL 3 HOUR AS over_time_limit
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY updated_at) AS run FROM flagged)
GROUP BY site_id, run
