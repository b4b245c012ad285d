WITH days AS (
    SELECT site_id, data_date FROM search_fact
    UNION SELECT site_id, data_date FROM progress_log
    UNION SELECT site_id, $due_date - unnest(range(daily_fetch_days))::INT FROM sites
),
counts AS (SELECT site_id, data_date, count(*) AS n FROM search_fact GROUP BY ALL),
best AS (SELECT *, true AS logged FROM progress_log QUALIFY $is_best_row)
SELECT site_id, data_date, coalesce(n, 0) AS record_count, if(n > 0, 'OK', 'NG') AS status,
       logged IS TRUE AS has_progress, record_position, is_date_completed, updated_at
FROM days LEFT JOIN counts USING (site_id, data_date) LEFT JOIN best USING (site_id, data_date)
WHERE data_date IS NOT NULL
