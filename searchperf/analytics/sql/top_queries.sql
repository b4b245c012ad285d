WITH by_url AS (
    SELECT site_id, query, url, $sums FROM search_fact WHERE query IS NOT NULL AND url IS NOT NULL GROUP BY ALL
),
by_query AS (
    SELECT site_id, query, first(url ORDER BY clicks DESC, impressions DESC, url) AS top_url, $sums
    FROM by_url GROUP BY ALL
)
SELECT site_id, row_number() OVER (PARTITION BY site_id ORDER BY clicks DESC, impressions DESC, query)::INT AS place,
       query, clicks, impressions, clicks / nullif(sum(clicks) OVER (PARTITION BY site_id), 0) AS click_share, top_url
FROM by_query QUALIFY place <= 20
