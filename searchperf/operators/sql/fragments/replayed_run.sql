log AS ($pruned_log),
$work_list,
pending AS (FROM work_list JOIN (SELECT site_id, batch_size FROM sites) USING (site_id) WHERE completed_rows = 0),
replies AS MATERIALIZED (
    SELECT *, if(http_status = 200 AND NOT $is_bad_body, len(json_extract(answer, '$$.rows[*]')), NULL) AS size
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS answer FROM source_replies
          QUALIFY reply_id = max(reply_id) OVER (PARTITION BY site_id, data_date, start_row, attempt))
    WHERE attempt BETWEEN 1 AND 4
),
good AS MATERIALIZED (
    SELECT site_id, data_date, start_row, min(attempt) AS tries, arg_min(size, attempt) AS size
    FROM replies WHERE size IS NOT NULL GROUP BY ALL
),
offsets AS (
    SELECT site_id, data_date, 0::BIGINT AS start_row, batch_size FROM pending
    UNION ALL
    SELECT site_id, data_date, start_row + size, batch_size
    FROM offsets JOIN good USING (site_id, data_date, start_row) WHERE size >= batch_size
),
used AS (
    SELECT site_id, count(DISTINCT call_id) AS earlier FROM api_calls
    WHERE (called_at AT TIME ZONE 'Asia/Tokyo')::DATE = $run_time::DATE GROUP BY ALL
),
calls AS (
    SELECT site_id, data_date, start_row, attempt, http_status, answer, size, batch_size
    FROM (SELECT site_id, data_date, start_row, unnest(range(1, coalesce(tries, 4) + 1)) AS attempt
          FROM offsets LEFT JOIN good USING (site_id, data_date, start_row))
    LEFT JOIN replies USING (site_id, data_date, start_row, attempt)
    JOIN pending USING (site_id, data_date)
    LEFT JOIN used USING (site_id)
    WINDOW before AS (PARTITION BY site_id ORDER BY data_date DESC, start_row, attempt
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(earlier, 0) + count(*) OVER before < 2000
        AND count(*) FILTER (size > 0) OVER before < daily_api_limit
),
fetched AS (
    SELECT site_id, data_date, count(*) AS calls, count(size) AS pages, count(*) FILTER (size > 0) AS filled,
           coalesce(sum(size), 0)::BIGINT AS records, bool_or(size < batch_size) AS is_closed,
           arg_max({'attempt': attempt, 'status': http_status, 'answer': answer, 'size': size}, (start_row, attempt))
               AS last
    FROM calls GROUP BY ALL
),
outcomes AS (
    SELECT *, CASE WHEN completed_rows > 0 THEN 'skipped' WHEN is_closed THEN 'fetched'
                   WHEN last.attempt = 4 AND last.size IS NULL THEN 'failed' ELSE 'deferred' END AS status
    FROM work_list LEFT JOIN fetched USING (site_id, data_date)
)
