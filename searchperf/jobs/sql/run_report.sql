WITH RECURSIVE log AS (FROM progress_log), $run,
entries AS (
    SELECT site_id, data_date, 1 AS part, record_position AS records, format('{:,}件', record_position) AS label
    FROM pages_read WHERE record_count < row_limit
    UNION ALL
    SELECT site_id, data_date, 2, 0, 'スキップ' FROM work_list WHERE completed_rows > 0 AND NOT initial_run
),
listed AS (
    SELECT site_id, count(*) FILTER (part = 1) AS fetched_dates, count(*) FILTER (part = 2) AS skipped_dates,
           coalesce(sum(records), 0)::BIGINT AS total_records,
           string_agg('- ' || data_date || ': ' || label || chr(10), '' ORDER BY part, data_date) AS lines
    FROM sites LEFT JOIN entries USING (site_id) GROUP BY site_id
)
SELECT * EXCLUDE (lines),
       (SELECT count(*) FROM pages_read p WHERE p.site_id = listed.site_id AND record_count > 0) AS calls_used,
       concat('**日ごとの処理結果:**' || chr(10) || lines,
              if(total_records > 0, chr(10) || format('**合計:** {:,}件', total_records), '')) AS report
FROM listed
