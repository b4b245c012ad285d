WITH pruned AS ($pruned_log),
reopened AS (
    SELECT site_id, data_date,
           if(count(*) FILTER (record_position = 0) = count(*), 'zero_position', 'newer_open_row') AS reason
    FROM progress_log ANTI JOIN (FROM pruned WHERE is_date_completed) USING (site_id, data_date)
    WHERE is_date_completed AND data_date IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM pruned p WHERE p.site_id = r.site_id AND p.data_date = r.data_date) AS rows_left,
       (SELECT count(*) FROM search_fact f WHERE f.site_id = r.site_id AND f.data_date = r.data_date) AS fact_rows
FROM reopened r
