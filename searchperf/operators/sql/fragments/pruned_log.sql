SELECT * FROM progress_log l
WHERE updated_at IS NULL OR updated_at >= $cutoff
   OR (record_position IS DISTINCT FROM 0 AND updated_at = (
        SELECT max(o.updated_at) FROM progress_log o
        WHERE o.site_id = l.site_id AND o.data_date = l.data_date
          AND o.updated_at < $cutoff AND o.record_position IS DISTINCT FROM 0))
