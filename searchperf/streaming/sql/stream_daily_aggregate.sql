SELECT site_id, data_date, url, query, $figures, count(*) AS records FROM ($usable_raw) GROUP BY ALL
