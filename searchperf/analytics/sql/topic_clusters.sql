WITH RECURSIVE links AS (
    SELECT DISTINCT site_id, url, query FROM search_fact WHERE query IS NOT NULL AND url IS NOT NULL AND clicks > 0
),
labelled (site_id, url, topic_url) USING KEY (site_id, url) AS (
    SELECT DISTINCT site_id, url, url FROM links
    UNION ALL
    SELECT site_id, url, min(offered)
    FROM (SELECT site_id, query, min(topic_url) AS offered
          FROM labelled JOIN links USING (site_id, url) GROUP BY site_id, query)
    JOIN links USING (site_id, query)
    JOIN recurring.labelled known USING (site_id, url)
    WHERE offered < known.topic_url GROUP BY site_id, url
),
sizes AS (
    SELECT site_id, topic_url, count(DISTINCT url) AS topic_urls, count(DISTINCT query) AS topic_queries
    FROM labelled JOIN links USING (site_id, url) GROUP BY ALL
)
SELECT * FROM labelled JOIN sizes USING (site_id, topic_url)
