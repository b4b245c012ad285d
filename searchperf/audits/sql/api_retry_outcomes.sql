WITH flagged AS (
    SELECT *, lag(call_id) OVER w IS NULL OR lag(http_status) OVER w = 200
              OR epoch_us(called_at) - epoch_us(lag(called_at) OVER w) > 60000000 AS opens
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_calls)
    WINDOW w AS (PARTITION BY site_id, request ORDER BY called_at, call_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id, request ORDER BY called_at, call_id) AS series
    FROM flagged
)
SELECT min(call_id) FILTER (opens) AS first_call_id, site_id, count(*) AS attempts,
       count(*) FILTER (http_status = 429) AS throttled, last(http_status ORDER BY called_at, call_id) AS last_status,
       last_status IS NOT DISTINCT FROM 200 AS succeeded, attempts > 4 AS over_retry_limit
FROM numbered GROUP BY site_id, request, series
