SELECT site_id, data_date, count(*) AS completed_rows, min(updated_at) AS completed_at
FROM progress_log WHERE is_date_completed AND data_date IS NOT NULL GROUP BY ALL
