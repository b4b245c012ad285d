deliveries AS (SELECT DISTINCT ON (page_id) * FROM landed_pages),
headers AS (SELECT * EXCLUDE (response), coalesce(len(response.rows), 0) AS record_count FROM deliveries),
latest AS (
    SELECT * FROM headers
    QUALIFY row_number() OVER (PARTITION BY site_id, data_date, start_row ORDER BY landed_at DESC, page_id DESC) = 1
),
page_records AS (
    SELECT page_id, start_row + place - 1 AS source_row, site_id, data_date, start_row,
           r.keys[1] AS query, r.keys[2] AS url, r.clicks AS clicks, r.impressions AS impressions,
           r.position AS position
    FROM (SELECT * EXCLUDE (response), unnest(response.rows) AS r, generate_subscripts(response.rows, 1) AS place
          FROM deliveries)
),
usable AS (SELECT * REPLACE ($normalized_url AS url) FROM page_records WHERE query IS NOT NULL AND url IS NOT NULL)
