WITH steps AS (
    SELECT *,
           lag(record_position) OVER (PARTITION BY site_id, data_date ORDER BY updated_at, record_position) AS previous
    FROM (SELECT DISTINCT site_id, data_date, updated_at, record_position FROM progress_log
          WHERE record_position > 0 AND data_date IS NOT NULL AND updated_at IS NOT NULL)
)
SELECT site_id, data_date, count(*) AS restarts, sum(previous)::BIGINT AS abandoned_records,
       min(updated_at) AS first_restart_at
FROM steps WHERE record_position <= previous GROUP BY ALL
