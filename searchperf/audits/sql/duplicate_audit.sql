WITH counts AS (
    SELECT site_id, data_date, count(*) AS total_rows, count(*) FILTER (NOT keyed) AS null_key_rows,
           count(DISTINCT (query, url)) FILTER (keyed) AS pairs,
           count(DISTINCT (query, url, impressions, clicks, avg_position)) FILTER (keyed) AS variants,
           count(DISTINCT query || '|' || url) AS texts
    FROM (SELECT *, query IS NOT NULL AND url IS NOT NULL AS keyed FROM search_fact WHERE data_date IS NOT NULL)
    GROUP BY ALL
)
SELECT * EXCLUDE (variants, texts), total_rows - null_key_rows - variants AS copied_rows,
       variants - pairs AS split_rows, pairs - texts AS collisions
FROM counts
