WITH RECURSIVE log AS (FROM progress_log), $run,
days_read AS (
    SELECT site_id, data_date, count(*) AS pages_read, arg_max(record_position, start_row) AS record_position,
           arg_max(record_count < row_limit, start_row) AS is_date_completed
    FROM pages_read WHERE initial_run GROUP BY ALL
)
SELECT d.*, count(url) AS fact_rows, $sums
FROM days_read d LEFT JOIN new_facts USING (site_id, data_date) GROUP BY ALL
