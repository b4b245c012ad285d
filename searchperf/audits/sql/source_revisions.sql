WITH RECURSIVE $chain,
kept AS (
    SELECT site_id, data_date, url, query, $sums
    FROM (SELECT DISTINCT * EXCLUDE (insert_time_japan) FROM search_fact WHERE query IS NOT NULL AND url IS NOT NULL)
    GROUP BY ALL
),
pairs AS (
    SELECT site_id, data_date,
           CASE WHEN s.clicks IS NULL THEN 'new' WHEN f.clicks IS NULL THEN 'gone'
                WHEN s.clicks = f.clicks AND s.impressions = f.impressions THEN 'same' ELSE 'changed' END AS kind,
           coalesce(f.clicks, 0) - coalesce(s.clicks, 0) AS clicks,
           coalesce(f.impressions, 0) - coalesce(s.impressions, 0) AS impressions
    FROM chain_facts f FULL JOIN kept s USING (site_id, data_date, url, query)
)
SELECT site_id, data_date, count(*) FILTER (kind = 'new') AS new_pairs, count(*) FILTER (kind = 'gone') AS gone_pairs,
       count(*) FILTER (kind = 'changed') AS changed_pairs, count(*) FILTER (kind = 'same') AS same_pairs,
       coalesce(sum(clicks), 0)::BIGINT AS clicks_change, coalesce(sum(impressions), 0)::BIGINT AS impressions_change
FROM (FROM closed SEMI JOIN search_fact USING (site_id, data_date)) LEFT JOIN pairs USING (site_id, data_date)
GROUP BY ALL
