WITH counts AS (
    SELECT site_id, data_date, count(f.site_id) AS row_count
    FROM ($site_calendars) LEFT JOIN search_fact f USING (site_id, data_date) GROUP BY ALL
),
judged AS (
    SELECT *, median(row_count) OVER w AS baseline FROM counts
    WINDOW w AS (PARTITION BY site_id ORDER BY data_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 28
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN row_count < baseline THEN 'low' ELSE 'high' END AS kind
FROM judged WHERE baseline >= 5 AND (row_count < baseline / 2 OR row_count > baseline * 2)
