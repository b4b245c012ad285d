row_number() OVER (
    PARTITION BY site_id, data_date
    ORDER BY is_date_completed DESC NULLS LAST, updated_at DESC NULLS LAST, record_position DESC NULLS LAST) = 1
