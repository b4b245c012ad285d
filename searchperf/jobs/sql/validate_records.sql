WITH $pages,
checked AS (
    SELECT page_id, source_row, site_id, data_date, query IS NULL OR url IS NULL AS rejected,
           [if(rejected, 'missing_key', NULL),
            if($broken_host, 'bad_url', NULL),
            if(clicks IS NULL OR impressions IS NULL OR position IS NULL, 'missing_measure', NULL),
            if(clicks > impressions, 'clicks_over_impressions', NULL),
            if(NOT rejected AND source_row > min(source_row) OVER (PARTITION BY page_id, query, url), 'repeated', NULL)
           ] AS rules
    FROM page_records
)
SELECT * FROM (SELECT page_id, source_row, unnest(rules) AS rule, site_id, data_date, rejected FROM checked)
WHERE rule IS NOT NULL
