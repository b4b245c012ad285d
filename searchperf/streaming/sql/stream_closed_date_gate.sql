WITH $pages,
judged AS (
    SELECT *, CASE WHEN data_date > timezone('Asia/Tokyo', landed_at)::DATE - 2 THEN 'early'
                   WHEN EXISTS (FROM progress_log l WHERE l.site_id = h.site_id AND l.data_date = h.data_date
                                AND is_date_completed AND updated_at <= timezone('Asia/Tokyo', landed_at)) THEN 'late'
                   ELSE 'accepted' END AS verdict
    FROM headers h
)
SELECT site_id, data_date, count(*) FILTER (verdict = 'accepted') AS accepted_pages,
       count(*) FILTER (verdict = 'late') AS late_pages, count(*) FILTER (verdict = 'early') AS early_pages,
       sum(if(verdict = 'accepted', record_count, 0))::BIGINT AS accepted_records,
       sum(if(verdict = 'accepted', 0, record_count))::BIGINT AS dropped_records
FROM judged GROUP BY ALL
