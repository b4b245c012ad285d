WITH counts AS (
    SELECT site_id, data_date, count(*) AS n, count(DISTINCT query || '|' || url) AS texts FROM search_fact GROUP BY ALL
),
best AS (SELECT * FROM progress_log QUALIFY $is_best_row)
SELECT site_id, data_date, coalesce(record_position, 0) AS fetched, coalesce(n, 0) AS saved,
       if(fetched > 0 AND saved > 0, fetched - saved, NULL) AS difference,
       100 * difference::DOUBLE / fetched AS reduction_pct, coalesce(texts, 0) AS unique_combinations,
       saved - unique_combinations AS potential_duplicates,
       CASE WHEN saved = 0 THEN 'not_saved' WHEN fetched = 0 THEN 'no_progress'
            WHEN difference > 0 THEN 'merged' ELSE 'saved' END AS conclusion
FROM counts FULL JOIN best USING (site_id, data_date) WHERE data_date IS NOT NULL
