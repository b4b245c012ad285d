work_list AS (
    SELECT d.*, (SELECT count(*) FROM log l
                 WHERE l.site_id = d.site_id AND l.data_date = d.data_date AND l.is_date_completed) AS completed_rows
    FROM (SELECT site_id, initial_run, daily_api_limit,
                 $due_date - unnest(range(if(initial_run, initial_fetch_days, daily_fetch_days)))::INT AS data_date
          FROM sites) d
)
