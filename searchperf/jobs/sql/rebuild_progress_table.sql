SELECT * FROM progress_log WHERE record_position > 0 AND data_date IS NOT NULL QUALIFY $is_best_row
