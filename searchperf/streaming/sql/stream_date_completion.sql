WITH RECURSIVE $pages,
paths AS (
    SELECT site_id, data_date, landed_at AS completed_at, record_count AS records,
           record_count < row_limit AS is_full_set
    FROM headers WHERE start_row = 0
    UNION
    SELECT p.site_id, p.data_date, greatest(completed_at, landed_at), records + record_count, record_count < row_limit
    FROM paths p JOIN headers h ON h.site_id = p.site_id AND h.data_date = p.data_date AND h.start_row = p.records
    WHERE NOT is_full_set
)
SELECT DISTINCT ON (site_id, data_date) site_id, data_date, completed_at, records
FROM paths WHERE is_full_set ORDER BY completed_at, records
