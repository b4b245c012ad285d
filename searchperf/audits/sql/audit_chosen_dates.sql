WITH RECURSIVE $chain,
days AS (SELECT site_id, unnest([DATE '2024-01-15', DATE '2024-02-04', DATE '2024-02-08']) AS data_date FROM sites),
counts AS (
    SELECT site_id, data_date, count(*) AS n, count(DISTINCT query || '|' || url) AS texts FROM search_fact GROUP BY ALL
),
best AS (SELECT * FROM progress_log QUALIFY $is_best_row),
landed AS (
    SELECT site_id, data_date, sum(record_count)::BIGINT AS landed_records,
           sum(record_count - coalesce(good, 0))::BIGINT AS rejected_records,
           sum(coalesce(good - pairs, 0))::BIGINT AS merged_records
    FROM chain SEMI JOIN closed USING (site_id, data_date)
    LEFT JOIN (SELECT page_id, count(*) AS good, count(DISTINCT (query, url)) AS pairs FROM usable GROUP BY ALL)
        USING (page_id)
    GROUP BY ALL
)
SELECT site_id, data_date, is_date_completed IS TRUE AS is_completed, coalesce(record_position, 0) AS fetched,
       coalesce(n, 0) AS saved, saved - coalesce(texts, 0) AS potential_duplicates,
       CASE WHEN saved = 0 THEN 'not_saved' WHEN fetched = 0 THEN 'no_progress'
            WHEN fetched > saved THEN 'merged' ELSE 'saved' END AS conclusion,
       landed_records, rejected_records, merged_records,
       saved + rejected_records + merged_records - landed_records AS unexplained_rows
FROM days
LEFT JOIN counts USING (site_id, data_date)
LEFT JOIN best USING (site_id, data_date)
LEFT JOIN landed USING (site_id, data_date)
