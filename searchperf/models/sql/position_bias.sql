WITH RECURSIVE cells AS (
    SELECT dense_rank() OVER (ORDER BY site_id, query, url) AS item, least(floor(avg_position), 20)::INT AS slot,
           clicks, impressions
    FROM search_fact
    WHERE query IS NOT NULL AND url IS NOT NULL AND clicks IS NOT NULL AND impressions > 0 AND avg_position >= 1
),
fitted AS (
    SELECT DISTINCT 0 AS iteration, slot, 1::DOUBLE AS bias FROM cells
    UNION ALL
    SELECT iteration + 1, slot, coalesce(sum(clicks) / nullif(sum(impressions * appeal), 0), 0)
    FROM (SELECT *, coalesce(sum(clicks) OVER (PARTITION BY item)
                             / nullif(sum(impressions * bias) OVER (PARTITION BY item), 0), 0) AS appeal
          FROM cells JOIN fitted USING (slot) WHERE iteration < 10)
    GROUP BY iteration, slot
)
SELECT slot, clicks, impressions, bias / nullif(max(bias) OVER (), 0) AS bias
FROM (SELECT slot, $sums FROM cells GROUP BY slot) JOIN fitted USING (slot) WHERE iteration = 10
