WITH $pages,
facts AS (SELECT page_id, url, query, $figures FROM usable GROUP BY ALL)
SELECT site_id, data_date, start_row, page_id, if(record_count = 0, 0, start_row + record_count) AS record_position,
       record_count < row_limit AS is_date_completed, count(url) AS fact_rows, $sums
FROM latest LEFT JOIN facts USING (page_id) GROUP BY ALL
