WITH parts AS (
    SELECT site_id, data_date, url, query, impressions, clicks, avg_position AS position,
           max(insert_time_japan) AS inserted
    FROM search_fact WHERE data_date IS NOT NULL AND url IS NOT NULL AND query IS NOT NULL GROUP BY ALL
)
SELECT site_id, data_date, url, query, $figures, max(inserted) AS insert_time_japan, count(*) AS parts
FROM parts GROUP BY ALL
