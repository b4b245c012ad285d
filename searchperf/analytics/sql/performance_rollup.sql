SELECT (3 - grouping(site_id) - grouping(month_start) - grouping(section))::INT AS level, site_id, month_start, section,
       $sums, coalesce(sum(clicks), 0) / nullif(sum(impressions), 0) AS ctr, count(DISTINCT query) AS queries
FROM (SELECT *, date_trunc('month', data_date)::DATE AS month_start, split_part(url, '/', 4) AS section
      FROM search_fact WHERE data_date IS NOT NULL AND url IS NOT NULL)
GROUP BY ROLLUP (site_id, month_start, section)
