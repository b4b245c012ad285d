WITH periods AS (
    SELECT site_id, query, data_date >= DATE '2024-01-12' AS is_current, $weighted_position AS position, $sums
    FROM search_fact WHERE query IS NOT NULL AND data_date BETWEEN DATE '2023-12-15' AND $due_date GROUP BY ALL
)
SELECT site_id, query, coalesce(c.clicks, 0) AS clicks, coalesce(p.clicks, 0) AS previous_clicks,
       coalesce(c.clicks, 0) - coalesce(p.clicks, 0) AS click_change, c.position, p.position AS previous_position,
       CASE WHEN p.clicks IS NULL THEN 'new' WHEN c.clicks IS NULL THEN 'lost'
            WHEN click_change > 0 THEN 'up' WHEN click_change < 0 THEN 'down' ELSE 'flat' END AS trend
FROM (FROM periods WHERE is_current) c FULL JOIN (FROM periods WHERE NOT is_current) p USING (site_id, query)
