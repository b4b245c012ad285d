WITH RECURSIVE $chain
SELECT site_id, data_date, reloaded, count(*) AS row_count, $sums
FROM (SELECT *, false AS reloaded FROM search_fact ANTI JOIN closed USING (site_id, data_date)
      UNION ALL
      SELECT *, true FROM chain_facts SEMI JOIN closed USING (site_id, data_date))
GROUP BY ALL
