$pages,
chain AS (
    SELECT * FROM latest WHERE start_row = 0
    UNION ALL
    SELECT n.* FROM chain c
    JOIN latest n ON n.site_id = c.site_id AND n.data_date = c.data_date AND n.start_row = c.start_row + c.record_count
    WHERE c.record_count >= c.row_limit
),
closed AS (SELECT site_id, data_date FROM chain WHERE record_count < row_limit),
chain_facts AS (
    SELECT site_id, data_date, url, query, $figures, $run_time AS insert_time_japan
    FROM usable SEMI JOIN chain USING (page_id) GROUP BY site_id, data_date, url, query
)
