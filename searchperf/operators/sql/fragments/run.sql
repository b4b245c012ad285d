$chain,
$work_list,
pages_read AS (
    SELECT chain.*, initial_run,
           count(*) FILTER (record_count > 0) OVER (
               PARTITION BY site_id ORDER BY data_date DESC, start_row) AS calls_used,
           if(record_count = 0, 0, start_row + record_count) AS record_position
    FROM chain JOIN work_list USING (site_id, data_date)
    WHERE completed_rows = 0
    QUALIFY calls_used - (record_count > 0)::INT < daily_api_limit
),
new_facts AS (
    SELECT site_id, data_date, url, query, $figures, $run_time AS insert_time_japan
    FROM usable SEMI JOIN pages_read USING (page_id) GROUP BY site_id, data_date, url, query
)
