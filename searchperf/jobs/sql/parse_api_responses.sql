WITH calls AS (
    SELECT DISTINCT call_id, site_id, http_status,
           if(json_valid(request), request, NULL)::JSON AS asked, if(json_valid(body), body, NULL)::JSON AS answer
    FROM api_calls
),
judged AS (
    SELECT *, json_extract(answer, '$$.rows[*]') AS records,
           CASE WHEN (regexp_full_match(asked ->> 'startDate', '\d{4}-\d\d-\d\d')
                      AND try_cast(asked ->> 'startDate' AS DATE) >= DATE '0001-01-01'
                      AND json_type(asked, 'startRow') IN ('BIGINT', 'UBIGINT')
                      AND json_type(asked, 'rowLimit') IN ('BIGINT', 'UBIGINT')) IS NOT TRUE THEN 'bad_request'
                WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN $is_bad_body THEN 'bad_body'
                ELSE 'ok' END AS outcome
    FROM calls
)
SELECT call_id, site_id, outcome,
       if(outcome <> 'bad_request', try_cast(asked ->> 'startDate' AS DATE), NULL) AS data_date,
       if(outcome <> 'bad_request', try_cast(asked ->> 'startRow' AS BIGINT), NULL) AS start_row,
       if(outcome <> 'bad_request', try_cast(asked ->> 'rowLimit' AS BIGINT), NULL) AS row_limit,
       if(outcome = 'ok', len(records), NULL) AS record_count,
       if(outcome = 'ok', coalesce(list_sum([try_cast(r ->> 'clicks' AS BIGINT) FOR r IN records]), 0), NULL)
           ::BIGINT AS clicks,
       if(outcome = 'ok', coalesce(list_sum([try_cast(r ->> 'impressions' AS BIGINT) FOR r IN records]), 0), NULL)
           ::BIGINT AS impressions
FROM judged
