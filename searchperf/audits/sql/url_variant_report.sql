WITH spelled AS (
    SELECT site_id, url AS spelling, $normalized_url AS page, count(*) AS n, coalesce(sum(clicks), 0) AS won
    FROM search_raw WHERE url IS NOT NULL GROUP BY site_id, url
)
SELECT site_id, page AS url, count(*) AS spellings, sum(n)::BIGINT AS records, sum(won)::BIGINT AS clicks,
       first(spelling ORDER BY won DESC, spelling) AS top_spelling, (sum(won) - max(won))::BIGINT AS other_clicks
FROM spelled GROUP BY site_id, page HAVING count(*) >= 2
