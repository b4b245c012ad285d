SELECT query, site_id, count(*) OVER (PARTITION BY query) AS site_count, clicks, impressions,
       impressions / sum(impressions) OVER (PARTITION BY query) AS impression_share,
       rank() OVER (PARTITION BY query ORDER BY impressions DESC) AS place
FROM (SELECT query, site_id, $sums FROM search_fact WHERE query IS NOT NULL AND impressions > 0 GROUP BY ALL)
QUALIFY site_count >= 2
