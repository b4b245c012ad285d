WITH counts AS (
    SELECT site_id,
           (SELECT count(DISTINCT data_date) FROM progress_log l
            WHERE l.site_id = s.site_id AND record_position > 0) AS old_dates,
           (SELECT count(*) FROM progress_v2 n WHERE n.site_id = s.site_id) AS new_rows
    FROM (SELECT site_id FROM progress_log UNION SELECT site_id FROM progress_v2) s
)
SELECT *, old_dates = new_rows AS is_match FROM counts
