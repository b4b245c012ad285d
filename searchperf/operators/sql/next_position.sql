WITH dated AS (SELECT * FROM progress_log WHERE data_date IS NOT NULL),
by_row AS (
    SELECT DISTINCT ON (site_id) * FROM dated WHERE NOT is_date_completed ORDER BY data_date DESC, record_position DESC
),
states AS (SELECT * FROM dated WHERE record_position > 0 OR is_date_completed QUALIFY $is_best_row),
by_state AS (SELECT DISTINCT ON (site_id) * FROM states WHERE NOT is_date_completed ORDER BY data_date DESC)
SELECT site_id, coalesce(r.data_date, $run_time::DATE) AS next_date, coalesce(r.record_position, 0) AS next_row,
       coalesce(s.data_date, $run_time::DATE) AS state_date, coalesce(s.record_position, 0) AS state_row
FROM sites LEFT JOIN by_row r USING (site_id) LEFT JOIN by_state s USING (site_id)
