WITH days AS (SELECT site_id, $due_date - unnest(range(initial_fetch_days))::INT AS data_date FROM sites),
logged AS (
    SELECT site_id, data_date, count(*) AS log_rows, bool_or(is_date_completed) AS done FROM progress_log GROUP BY ALL
),
missing AS (
    SELECT *, data_date - (row_number() OVER (PARTITION BY site_id ORDER BY data_date))::INT AS island
    FROM days LEFT JOIN logged USING (site_id, data_date) WHERE done IS NOT TRUE
)
SELECT site_id, min(data_date) AS gap_start, max(data_date) AS gap_end, count(*) AS gap_days,
       count(log_rows) AS started_days
FROM missing GROUP BY site_id, island
