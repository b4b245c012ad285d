WITH by_url AS (
    SELECT site_id, url, count(DISTINCT query) AS queries, $weighted_position AS position, $sums
    FROM search_fact WHERE url IS NOT NULL GROUP BY ALL
)
SELECT site_id, url, clicks, impressions, queries, position,
       sum(clicks) OVER so_far / nullif(sum(clicks) OVER site, 0) AS cumulative_share,
       5 * (sum(clicks) OVER so_far - clicks) < 4 * sum(clicks) OVER site AS is_core
FROM by_url
WINDOW site AS (PARTITION BY site_id), so_far AS (PARTITION BY site_id ORDER BY clicks DESC, url)
