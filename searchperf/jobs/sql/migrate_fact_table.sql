SELECT site_id, data_date, count(*) AS row_count, count(DISTINCT url) AS urls, count(DISTINCT query) AS queries,
       $sums, max(insert_time_japan) AS last_insert
FROM search_fact WHERE data_date IS NOT NULL GROUP BY ALL
