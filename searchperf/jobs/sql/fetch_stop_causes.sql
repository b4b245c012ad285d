WITH RECURSIVE $replayed_run,
counted AS (
    SELECT *, coalesce(sum(filled) OVER (PARTITION BY site_id ORDER BY data_date DESC), 0)::BIGINT AS processed_count,
           if(last.size IS NULL, last, NULL) AS stuck
    FROM outcomes
)
SELECT site_id, data_date, coalesce(records, 0) AS start_record, coalesce(stuck.attempt, 0)::BIGINT AS attempts,
       processed_count,
       CASE WHEN status = 'deferred' THEN if(processed_count >= daily_api_limit, 'page_limit', 'daily_quota')
            WHEN stuck.status IS NULL THEN 'timeout'
            ELSE CASE stuck.status WHEN 200 THEN 'bad_body' WHEN 400 THEN 'bad_request' WHEN 401 THEN 'unauthorized'
                                   WHEN 403 THEN 'forbidden' WHEN 429 THEN 'throttled' ELSE 'server_error' END
       END AS cause,
       stuck.status AS last_status,
       if(json_type(stuck.answer, '$$.error.message') = 'VARCHAR', stuck.answer ->> '$$.error.message', NULL) AS detail
FROM counted
WHERE status IN ('failed', 'deferred')
