SELECT to_timestamp(floor(epoch_us(called_at) / 60000000) * 60) AS minute_start, count(*) AS calls,
       count(DISTINCT site_id) AS sites, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, count(*) > 600 AS over_limit
FROM (SELECT DISTINCT call_id, site_id, called_at, http_status FROM api_calls) GROUP BY minute_start
