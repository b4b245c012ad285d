SELECT error_id, e.site_id, count(call_id) AS failed_calls,
       last(call_id ORDER BY called_at, call_id) AS last_call_id,
       last(http_status ORDER BY called_at, call_id) AS last_status
FROM (SELECT DISTINCT error_id, site_id, occurred_at FROM error_log) e
LEFT JOIN (SELECT DISTINCT call_id, site_id, called_at, http_status FROM api_calls
           WHERE http_status IS DISTINCT FROM 200) c
  ON c.site_id = e.site_id AND epoch_us(occurred_at) - epoch_us(called_at) BETWEEN 0 AND 120000000
GROUP BY error_id, e.site_id
