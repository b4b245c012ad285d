WITH checks AS (
    SELECT site_id,
           unnest(['null_key', 'null_measure', 'null_insert_time', 'empty_query', 'raw_url',
                   'clicks_over_impressions', 'position_below_one', 'loaded_early']) AS rule,
           unnest([data_date IS NULL OR url IS NULL OR query IS NULL,
                   impressions IS NULL OR clicks IS NULL OR avg_position IS NULL,
                   insert_time_japan IS NULL, length(query) = 0, regexp_matches(url, '[?#]'),
                   clicks > impressions, avg_position < 1, insert_time_japan::DATE - data_date < 2]) AS fails
    FROM search_fact
)
SELECT site_id, rule, count(*) FILTER (fails) AS failing_rows, count(*) AS total_rows FROM checks GROUP BY ALL
