SELECT * FROM progress_log
WHERE (data_date BETWEEN DATE '1900-01-01' AND DATE '9999-12-31'
       AND updated_at < $cutoff AND record_position IN (0, 25000)) IS NOT TRUE
