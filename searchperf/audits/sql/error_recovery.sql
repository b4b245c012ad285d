WITH named AS (
    SELECT DISTINCT error_id, site_id, [c.value FOR c IN context IF c.name = 'date'][1] AS day_text, error_type,
           date_trunc('second', timezone('Asia/Tokyo', occurred_at)) AS occurred_japan
    FROM error_log
),
errors AS (
    SELECT error_id, site_id, try_cast(day_text AS DATE) AS data_date, error_type, occurred_japan FROM named
    WHERE regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND data_date >= DATE '0001-01-01'
)
SELECT e.*, min(updated_at) AS recovered_at, date_diff('second', occurred_japan, recovered_at) AS recovery_seconds
FROM errors e LEFT JOIN progress_log l
  ON l.site_id = e.site_id AND l.data_date = e.data_date AND is_date_completed AND updated_at >= occurred_japan
GROUP BY error_id, e.site_id, e.data_date, error_type, occurred_japan
