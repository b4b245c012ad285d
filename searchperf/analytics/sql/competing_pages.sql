WITH shown AS (
    SELECT * FROM search_fact WHERE data_date IS NOT NULL AND query IS NOT NULL AND url IS NOT NULL AND impressions > 0
),
by_url AS (
    SELECT site_id, query, url, sum(impressions) AS n, sum(sum(impressions)) OVER (PARTITION BY site_id, query) AS whole
    FROM shown GROUP BY site_id, query, url
),
contested AS (
    SELECT site_id, query, count(*) FILTER (10 * n >= whole) AS rivals, sum(n)::BIGINT AS impressions,
           first(url ORDER BY n DESC, url) AS leading_url, max(n) / sum(n) AS leading_share
    FROM by_url GROUP BY ALL HAVING rivals >= 2
),
leaders AS (
    SELECT site_id, query, data_date, first(url ORDER BY n DESC, url) AS leader
    FROM (SELECT site_id, query, data_date, url, sum(impressions) AS n FROM shown GROUP BY ALL) GROUP BY ALL
),
changes AS (
    SELECT *, leader <> lag(leader) OVER (PARTITION BY site_id, query ORDER BY data_date) AS changed FROM leaders
)
SELECT c.*, count(*) FILTER (changed) AS switches FROM contested c JOIN changes USING (site_id, query) GROUP BY ALL
