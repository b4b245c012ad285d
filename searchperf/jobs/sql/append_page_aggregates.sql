WITH $pages
SELECT site_id, data_date, start_row, url, query, $figures, $run_time AS insert_time_japan
FROM usable SEMI JOIN latest USING (page_id) GROUP BY site_id, data_date, start_row, url, query
