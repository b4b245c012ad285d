WITH seen AS (
    SELECT DISTINCT site_id, query, date_trunc('week', data_date)::DATE AS week_start FROM search_fact
    WHERE data_date IS NOT NULL AND query IS NOT NULL
),
weeks AS (
    SELECT site_id, first_week + unnest(range(0, last_week - first_week + 1, 7))::INT AS week_start
    FROM (SELECT site_id, min(week_start) AS first_week, max(week_start) AS last_week FROM seen GROUP BY ALL)
),
moves AS (
    FROM (SELECT *, week_start = min(week_start) OVER (PARTITION BY site_id, query) AS is_new FROM seen)
    FULL JOIN (SELECT site_id, query, week_start + 7 AS week_start, true AS was_active FROM seen)
    USING (site_id, query, week_start)
)
SELECT site_id, week_start, count(is_new) AS active, count(*) FILTER (is_new) AS new_queries,
       count(is_new) FILTER (was_active) AS kept, active - new_queries - kept AS returned,
       count(was_active) FILTER (is_new IS NULL) AS lost
FROM weeks LEFT JOIN moves USING (site_id, week_start) GROUP BY site_id, week_start
