WITH RECURSIVE $chain,
stored AS (SELECT site_id, data_date, count(*) AS saved, sum(impressions) AS shown FROM search_fact GROUP BY ALL),
best AS (
    SELECT *, count(*) OVER (PARTITION BY site_id, data_date) AS log_rows FROM progress_log QUALIFY $is_best_row
),
problems AS (
    SELECT *, CASE WHEN is_date_completed AND record_position > 0 AND saved IS NULL THEN 'lost'
                   WHEN is_date_completed AND record_position > 0 AND saved > record_position THEN 'overfilled'
                   WHEN is_date_completed IS NOT TRUE
                    AND data_date <= $due_date - if(initial_run, initial_fetch_days, daily_fetch_days) THEN 'abandoned'
              END AS problem
    FROM stored FULL JOIN best USING (site_id, data_date) JOIN sites USING (site_id)
    WHERE data_date IS NOT NULL AND problem IS NOT NULL
),
landed AS (SELECT site_id, data_date, count(*) AS pages FROM chain SEMI JOIN closed USING (site_id, data_date) GROUP BY ALL),
reloaded AS (SELECT site_id, data_date, count(*) AS new_rows, sum(impressions) AS new_shown FROM chain_facts GROUP BY ALL)
SELECT site_id, data_date, problem, if(pages > 0, 'reloaded', 'queued') AS action, coalesce(saved, 0) AS rows_before,
       coalesce(if(pages > 0, new_rows, saved), 0) AS rows_after,
       coalesce(log_rows, 0) + coalesce(pages, 0) AS progress_rows,
       coalesce(if(pages > 0, new_shown, shown), 0)::BIGINT AS impressions_after
FROM problems LEFT JOIN landed USING (site_id, data_date) LEFT JOIN reloaded USING (site_id, data_date)
