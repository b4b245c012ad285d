SELECT * FROM progress_log WHERE updated_at IS NULL OR updated_at >= $cutoff
UNION ALL
SELECT * FROM progress_log
WHERE updated_at < $cutoff AND data_date IS NOT NULL AND (record_position > 0 OR is_date_completed)
QUALIFY $is_best_row
