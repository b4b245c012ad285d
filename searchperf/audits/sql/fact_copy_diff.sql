SELECT site_id, data_date,
       count(*) FILTER (kind = 'source') AS source_rows, count(*) FILTER (kind = 'copy') AS copy_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows, count(*) FILTER (kind = 'extra') AS extra_rows,
       missing_rows + extra_rows = 0 AS is_equal
FROM (SELECT *, 'source' AS kind FROM search_fact
      UNION ALL SELECT *, 'copy' FROM search_fact_v2
      UNION ALL SELECT *, 'missing' FROM (FROM search_fact EXCEPT ALL FROM search_fact_v2)
      UNION ALL SELECT *, 'extra' FROM (FROM search_fact_v2 EXCEPT ALL FROM search_fact))
WHERE data_date IS NOT NULL GROUP BY site_id, data_date
