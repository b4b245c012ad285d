WITH expected AS (
    SELECT * FROM search_fact f
    WHERE data_date <= (SELECT max(data_date) FROM search_fact_v2 c WHERE c.site_id = f.site_id)
),
differing AS (
    SELECT site_id, data_date FROM (FROM expected EXCEPT ALL FROM search_fact_v2)
    UNION SELECT site_id, data_date FROM (FROM search_fact_v2 EXCEPT ALL FROM expected)
),
copied AS (SELECT site_id, data_date, count(*) AS n FROM search_fact_v2 GROUP BY ALL),
wanted AS (SELECT site_id, data_date, count(*) AS n, $sums FROM expected GROUP BY ALL)
SELECT site_id, data_date,
       CASE WHEN c.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       coalesce(c.n, 0) AS rows_before, coalesce(w.n, 0) AS rows_after, coalesce(impressions, 0) AS impressions_after
FROM differing LEFT JOIN copied c USING (site_id, data_date) LEFT JOIN wanted w USING (site_id, data_date)
