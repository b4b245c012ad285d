WITH log AS (FROM progress_log), $work_list
SELECT site_id, data_date, completed_rows, if(completed_rows > 0, 'completed', 'pending') AS status,
       if(completed_rows = 0,
          row_number() OVER (PARTITION BY site_id, completed_rows ORDER BY data_date DESC), NULL) AS fetch_order
FROM work_list
