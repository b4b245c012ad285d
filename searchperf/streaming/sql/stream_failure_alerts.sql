SELECT site_id, to_timestamp(floor(epoch_us(called_at) / 600000000) * 600) AS period_start, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, count(*) FILTER (http_status = 429) AS throttled
FROM (SELECT DISTINCT call_id, site_id, called_at, http_status FROM api_calls)
GROUP BY site_id, period_start
HAVING failed > 3
