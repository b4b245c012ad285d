WITH RECURSIVE log AS (FROM progress_log), $run
SELECT site_id, data_date, start_row, page_id, record_count, calls_used FROM pages_read
