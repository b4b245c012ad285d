WITH RECURSIVE log AS (FROM progress_log), $run
SELECT * FROM new_facts WHERE site_id IN (SELECT site_id FROM sites WHERE NOT initial_run)
