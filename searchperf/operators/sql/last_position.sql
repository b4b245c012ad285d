SELECT site_id, 'time' AS basis, * EXCLUDE (site_id) FROM progress_log WHERE record_position > 0
QUALIFY row_number() OVER (
    PARTITION BY site_id ORDER BY updated_at DESC, data_date DESC, record_position DESC, is_date_completed DESC) = 1
UNION ALL
SELECT site_id, 'date', * EXCLUDE (site_id) FROM progress_log
QUALIFY row_number() OVER (
    PARTITION BY site_id ORDER BY data_date DESC, updated_at DESC, record_position DESC, is_date_completed DESC) = 1
