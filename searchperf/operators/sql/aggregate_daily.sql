SELECT site_id, data_date, url, query, $figures FROM ($usable_raw) GROUP BY ALL
