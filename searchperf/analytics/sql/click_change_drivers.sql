WITH rated AS (
    SELECT *, impressions * (sum(clicks) OVER slot / sum(impressions) OVER slot) AS expected
    FROM search_fact WHERE avg_position >= 1 AND impressions > 0 AND clicks IS NOT NULL
    WINDOW slot AS (PARTITION BY least(floor(avg_position), 20))
),
periods AS (
    SELECT site_id, url, query, data_date > $due_date - 28 AS is_current, $sums, sum(expected) AS expected
    FROM rated WHERE data_date BETWEEN $due_date - 55 AND $due_date AND query IS NOT NULL AND url IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, url, coalesce(sum(p.clicks), 0)::BIGINT AS previous_clicks,
       coalesce(sum(p.clicks) FILTER (c.clicks IS NULL), 0)::BIGINT AS lost_clicks,
       coalesce(sum(p.clicks * c.impressions / p.impressions), 0) AS after_demand,
       coalesce(sum(p.clicks * c.expected / nullif(p.expected, 0)), 0) AS after_rank,
       coalesce(sum(c.clicks) FILTER (p.clicks IS NULL), 0)::BIGINT AS new_clicks,
       coalesce(sum(c.clicks), 0)::BIGINT AS clicks
FROM (FROM periods WHERE NOT is_current) p FULL JOIN (FROM periods WHERE is_current) c USING (site_id, url, query)
GROUP BY site_id, url
