WITH updates AS (
    SELECT DISTINCT ON (site_id, data_date) * FROM progress_log WHERE data_date IS NOT NULL
    ORDER BY updated_at DESC, record_position DESC, is_date_completed DESC
)
SELECT u.*, 'updated' AS action FROM updates u JOIN progress_v2 USING (site_id, data_date)
UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN progress_v2 USING (site_id, data_date)
UNION ALL SELECT *, 'kept' FROM progress_v2 ANTI JOIN updates USING (site_id, data_date)
