WITH numbered AS (
    SELECT row_no, site_id, data_date,
           row_number() OVER (PARTITION BY site_id, data_date ORDER BY row_no) - 1 AS source_row,
           coalesce(batch_size, 25000) AS row_limit, source_row // row_limit * row_limit AS start_row
    FROM search_raw LEFT JOIN sites USING (site_id)
)
SELECT *, count(*) OVER (PARTITION BY site_id, data_date, start_row) AS page_records,
       page_records < row_limit AS is_closing
FROM numbered
