SELECT site_id, first_day + unnest(range(last_day - first_day + 1))::INT AS data_date
FROM (SELECT site_id, min(data_date) AS first_day, max(data_date) AS last_day FROM search_fact GROUP BY ALL)
