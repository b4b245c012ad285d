WITH usable AS ($usable_raw),
stacked AS (
    SELECT *, 'query' AS dimension, query AS dimension_value FROM usable
    UNION ALL SELECT *, 'page', url FROM usable
    UNION ALL SELECT *, 'date', '' FROM usable
)
SELECT site_id, data_date, dimension, dimension_value, count(*) AS records, $sums,
       avg(coalesce(position, 0)) AS avg_position
FROM stacked GROUP BY ALL
