WITH marks AS (
    SELECT site_id, coalesce(max(data_date), DATE '1900-01-01') AS watermark
    FROM (SELECT site_id FROM search_fact UNION SELECT site_id FROM search_fact_v2)
    LEFT JOIN search_fact_v2 USING (site_id) GROUP BY ALL
),
destination AS (
    SELECT *, false AS added FROM search_fact_v2
    UNION ALL
    SELECT f.*, true FROM search_fact f JOIN marks USING (site_id) WHERE data_date > watermark
)
SELECT site_id, watermark, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(added) AS rows_after, max(data_date) AS newest_date, $sums
FROM marks LEFT JOIN destination USING (site_id) GROUP BY ALL
