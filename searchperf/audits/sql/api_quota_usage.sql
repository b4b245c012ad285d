WITH once AS (SELECT DISTINCT call_id, site_id, called_at, http_status FROM api_calls),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY site_id ORDER BY epoch_us(called_at) RANGE 59999999 PRECEDING) AS recent
    FROM (FROM once UNION ALL SELECT * REPLACE (NULL AS site_id) FROM once)
)
SELECT site_id, timezone('Asia/Tokyo', called_at)::DATE AS call_date, count(*) AS calls,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed, max(recent) AS peak_minute,
       calls > 2000 OR peak_minute > 600 AS over_quota
FROM counted GROUP BY site_id, call_date
