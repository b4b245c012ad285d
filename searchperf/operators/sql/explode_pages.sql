WITH $pages
SELECT page_id, source_row, site_id, data_date, query, url, coalesce(clicks, 0) AS clicks,
       coalesce(impressions, 0) AS impressions, coalesce(position, 0) AS position
FROM page_records
