WITH RECURSIVE $pages,
open_days AS (
    SELECT site_id, data_date,
           coalesce(first(record_position ORDER BY updated_at DESC, record_position DESC)
                    FILTER (record_position > 0), 0) AS start_row
    FROM progress_log WHERE data_date IS NOT NULL
    GROUP BY ALL HAVING bool_or(is_date_completed) IS NOT TRUE
),
resumed AS (
    SELECT * FROM latest SEMI JOIN open_days USING (site_id, data_date, start_row)
    UNION ALL
    SELECT n.* FROM resumed c
    JOIN latest n ON n.site_id = c.site_id AND n.data_date = c.data_date AND n.start_row = c.start_row + c.record_count
    WHERE c.record_count >= c.row_limit
)
SELECT site_id, data_date, start_row, url, query, $figures, $run_time AS insert_time_japan
FROM usable SEMI JOIN resumed USING (page_id) GROUP BY site_id, data_date, start_row, url, query
