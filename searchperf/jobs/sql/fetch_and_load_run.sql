WITH RECURSIVE $replayed_run,
loaded AS (
    SELECT site_id, data_date, r -> 'keys' ->> 0 AS query, r -> 'keys' ->> 1 AS url,
           try_cast(r ->> 'impressions' AS BIGINT) AS impressions
    FROM (SELECT *, unnest(json_extract(answer, '$$.rows[*]')) AS r FROM calls WHERE size IS NOT NULL)
),
facts AS (
    SELECT site_id, data_date, count(*) AS fact_rows, sum(impressions)::BIGINT AS shown
    FROM (SELECT site_id, data_date, impressions
          FROM search_fact ANTI JOIN (FROM fetched WHERE pages > 0) USING (site_id, data_date)
          UNION ALL
          SELECT site_id, data_date, sum(impressions) FROM loaded WHERE query IS NOT NULL AND url IS NOT NULL
          GROUP BY site_id, data_date, query, $normalized_url)
    GROUP BY ALL
),
logged AS (SELECT site_id, data_date, count(*) AS log_rows FROM log GROUP BY ALL)
SELECT site_id, data_date, status, coalesce(calls, 0) AS calls, coalesce(pages, 0) AS pages_read,
       coalesce(records, 0) AS records, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(log_rows, 0) + coalesce(pages, 0) AS progress_rows, coalesce(shown, 0) AS impressions
FROM outcomes LEFT JOIN facts USING (site_id, data_date) LEFT JOIN logged USING (site_id, data_date)
