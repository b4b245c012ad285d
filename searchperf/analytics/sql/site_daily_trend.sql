WITH days AS (
    SELECT site_id, data_date, $weighted_position AS position, $sums
    FROM ($site_calendars) LEFT JOIN search_fact USING (site_id, data_date) GROUP BY ALL
)
SELECT site_id, data_date, clicks, impressions, clicks / nullif(impressions, 0) AS ctr, position,
       (sum(clicks) OVER (PARTITION BY site_id ORDER BY data_date ROWS 6 PRECEDING))::BIGINT AS clicks_7d,
       lag(clicks, 7) OVER (PARTITION BY site_id ORDER BY data_date) AS clicks_week_before
FROM days
