SELECT * FROM progress_log
WHERE data_date IS NOT NULL AND (record_position > 0 OR is_date_completed)
QUALIFY $is_best_row
