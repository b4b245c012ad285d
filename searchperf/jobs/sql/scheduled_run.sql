WITH RECURSIVE log AS ($pruned_log), $run,
days_read AS (
    SELECT site_id, data_date, count(*) AS pages, sum(record_count)::BIGINT AS records,
           bool_or(record_count < row_limit) AS is_closed
    FROM pages_read GROUP BY ALL
),
facts AS (
    SELECT site_id, data_date, count(*) AS fact_rows
    FROM (FROM search_fact ANTI JOIN days_read USING (site_id, data_date) UNION ALL FROM new_facts) GROUP BY ALL
),
logged AS (SELECT site_id, data_date, count(*) AS log_rows FROM log GROUP BY ALL)
SELECT site_id, data_date,
       CASE WHEN completed_rows > 0 THEN 'skipped'
            WHEN is_closed THEN 'fetched'
            WHEN daily_api_limit <= (SELECT count(*) FROM pages_read p WHERE p.site_id = w.site_id
                                     AND p.data_date >= w.data_date AND p.record_count > 0) THEN 'deferred'
            ELSE 'failed' END AS status,
       coalesce(pages, 0) AS pages_read, coalesce(records, 0) AS records, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(log_rows, 0) + coalesce(pages, 0) AS progress_rows
FROM work_list w
LEFT JOIN days_read USING (site_id, data_date)
LEFT JOIN facts USING (site_id, data_date)
LEFT JOIN logged USING (site_id, data_date)
