SELECT *, false AS added FROM progress_v2
UNION ALL
SELECT *, true FROM progress_log WHERE record_position > 0 AND data_date IS NOT NULL QUALIFY $is_best_row
