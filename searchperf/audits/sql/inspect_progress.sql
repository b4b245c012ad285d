SELECT site_id, data_date, count(*) OVER w AS row_count, count(*) FILTER (record_position = 0) OVER w AS zero_rows,
       count(*) FILTER (is_date_completed) OVER w AS true_rows,
       count(*) FILTER (NOT is_date_completed) OVER w AS false_rows,
       is_date_completed IS TRUE AS latest_completed, record_position AS latest_position,
       updated_at AS latest_updated_at
FROM progress_log
WINDOW w AS (PARTITION BY site_id, data_date)
QUALIFY $is_best_row
