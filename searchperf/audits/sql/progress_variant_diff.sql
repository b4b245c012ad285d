WITH loader AS (SELECT * FROM progress_log WHERE record_position > 0 OR is_date_completed QUALIFY $is_best_row),
migration AS (SELECT * FROM progress_log WHERE record_position > 0 QUALIFY $is_best_row)
SELECT site_id, data_date,
       l.record_position AS loader_position, l.is_date_completed AS loader_completed, l.updated_at AS loader_updated_at,
       m.record_position AS migration_position, m.is_date_completed AS migration_completed,
       m.updated_at AS migration_updated_at
FROM loader l LEFT JOIN migration m USING (site_id, data_date)
WHERE data_date IS NOT NULL
  AND (l.record_position IS DISTINCT FROM m.record_position OR l.updated_at IS DISTINCT FROM m.updated_at
       OR l.is_date_completed IS DISTINCT FROM m.is_date_completed)
