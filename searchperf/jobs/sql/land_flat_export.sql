WITH days AS (
    SELECT site_id, data_date, coalesce(batch_size, 25000) AS row_limit, count(*) AS records
    FROM search_raw LEFT JOIN sites USING (site_id) GROUP BY ALL
)
SELECT site_id, data_date, start_row, row_limit, least(row_limit, records - start_row) AS record_count,
       record_count < row_limit AS is_closing
FROM (SELECT *, unnest(range(0, records + 1, row_limit)) AS start_row FROM days)
