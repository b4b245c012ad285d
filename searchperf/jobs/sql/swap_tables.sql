SELECT table_name, site_id, count(*) AS row_count, min(data_date) AS first_date, max(data_date) AS last_date,
       coalesce(sum(amount), 0)::BIGINT AS total
FROM (SELECT 'search_fact' AS table_name, site_id, data_date, impressions AS amount FROM search_fact_v2
      UNION ALL SELECT 'progress_log', site_id, data_date, record_position FROM progress_v2
      UNION ALL SELECT 'search_fact_backup_20240210110000', site_id, data_date, impressions FROM search_fact
      UNION ALL SELECT 'progress_log_backup_20240210110000', site_id, data_date, record_position FROM progress_log)
GROUP BY ALL
