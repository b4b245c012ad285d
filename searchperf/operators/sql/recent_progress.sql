SELECT site_id,
       row_number() OVER (
           PARTITION BY site_id
           ORDER BY updated_at DESC, data_date DESC, record_position DESC, is_date_completed DESC)::INT AS recency,
       * EXCLUDE (site_id)
FROM progress_log QUALIFY recency <= 50
