WITH aged AS (SELECT *, updated_at < max(updated_at) OVER () - INTERVAL 90 MINUTE AS is_old FROM progress_log)
SELECT * EXCLUDE (is_old) FROM aged WHERE is_old IS NOT TRUE
UNION ALL
SELECT * EXCLUDE (is_old) FROM aged WHERE is_old AND record_position IS DISTINCT FROM 0 AND data_date IS NOT NULL
QUALIFY updated_at = max(updated_at) OVER (PARTITION BY site_id, data_date)
