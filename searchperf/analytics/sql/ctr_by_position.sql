WITH slots AS (
    SELECT site_id, least(floor(avg_position), 20)::INT AS slot, $sums FROM search_fact
    WHERE avg_position >= 1 AND impressions > 0 AND clicks IS NOT NULL GROUP BY ALL
)
SELECT *, clicks / impressions AS ctr,
       sum(clicks) OVER (PARTITION BY slot) / sum(impressions) OVER (PARTITION BY slot) AS overall_ctr,
       impressions * overall_ctr AS expected_clicks
FROM slots
