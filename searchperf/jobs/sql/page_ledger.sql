WITH $pages
SELECT page_id, site_id, data_date, start_row, record_count, start_row + record_count AS next_row,
       if(record_count = 0, 0, next_row) AS record_position, record_count < row_limit AS is_date_completed,
       date_trunc('second', timezone('Asia/Tokyo', landed_at)) AS updated_at
FROM headers
