WITH links AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, url) AS n
    FROM (SELECT DISTINCT site_id, url, query FROM search_fact WHERE query IS NOT NULL AND url IS NOT NULL)
)
SELECT site_id, a.url AS url_a, b.url AS url_b, count(*) AS shared_queries, a.n + b.n - count(*) AS all_queries,
       shared_queries / all_queries AS overlap
FROM links a JOIN links b USING (site_id, query) WHERE a.url < b.url
GROUP BY site_id, a.url, b.url, a.n, b.n HAVING shared_queries >= 2 AND 5 * shared_queries >= all_queries
