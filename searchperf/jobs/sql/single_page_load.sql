WITH $pages
SELECT site_id, data_date, url, query, $figures, $run_time AS insert_time_japan
FROM usable
WHERE page_id IN (SELECT page_id FROM latest JOIN sites USING (site_id) WHERE data_date = start_date AND start_row = 0)
GROUP BY site_id, data_date, url, query
