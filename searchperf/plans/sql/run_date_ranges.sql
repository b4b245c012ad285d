SELECT run_id, site_id, date_trunc('second', timezone('Asia/Tokyo', requested_at)) AS started_japan,
       strftime(started_japan, '%Y-%m-%d %H:%M:%S') AS started_text,
       started_japan - INTERVAL 90 MINUTE AS cleanup_before,
       started_japan::DATE - 1
           - if(r.initial_run, coalesce(initial_fetch_days, 365), coalesce(daily_fetch_days, 3)) AS range_start,
       started_japan::DATE - 2 AS range_end
FROM run_requests r LEFT JOIN sites USING (site_id)
