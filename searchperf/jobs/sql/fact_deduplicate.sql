SELECT * EXCLUDE (insert_time_japan), min(insert_time_japan) AS insert_time_japan, count(*) AS copies
FROM search_fact GROUP BY ALL
