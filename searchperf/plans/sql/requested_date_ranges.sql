WITH parsed AS (
    SELECT run_id, site_id,
           CASE WHEN coalesce(start_date, '') = '' THEN timezone('Asia/Tokyo', requested_at)::DATE - 2
                WHEN regexp_full_match(start_date, '\d{4}-\d\d?-\d\d?') AND start_date NOT LIKE '0000%'
                THEN try_cast(start_date AS DATE) END AS first_day,
           CASE WHEN coalesce(end_date, '') = '' THEN first_day
                WHEN regexp_full_match(end_date, '\d{4}-\d\d?-\d\d?') AND end_date NOT LIKE '0000%'
                THEN try_cast(end_date AS DATE) END AS last_day
    FROM run_requests
),
counted AS (
    SELECT *, (SELECT count(DISTINCT data_date) FROM progress_log l
               WHERE l.site_id = p.site_id AND is_date_completed AND data_date BETWEEN first_day AND last_day) AS done
    FROM parsed p
)
SELECT run_id, site_id, first_day IS NOT NULL AND last_day IS NOT NULL AS is_valid,
       if(is_valid, first_day, NULL) AS range_start, if(is_valid, last_day, NULL) AS range_end,
       if(is_valid, greatest(last_day - first_day + 1, 0), NULL) AS day_count, day_count - done AS pending_days
FROM counted
