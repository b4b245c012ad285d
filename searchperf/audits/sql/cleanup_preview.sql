WITH judged AS (
    SELECT *, (updated_at < $cutoff) IS TRUE AS is_old, record_position IS NOT DISTINCT FROM 0 AS is_zero,
           (record_position > 0 OR is_date_completed) IS TRUE AS is_heeded
    FROM progress_log
),
verdicts AS (
    SELECT site_id, data_date, is_date_completed, is_old,
           is_zero AS zero_rows,
           data_date IS NULL OR updated_at < max(updated_at) OVER (PARTITION BY site_id, data_date, is_old)
               AS superseded_rows,
           is_zero OR data_date IS NULL
               OR updated_at < max(updated_at) OVER (PARTITION BY site_id, data_date, is_old, is_zero) AS keep_latest,
           NOT is_heeded OR data_date IS NULL OR 1 < row_number() OVER (
               PARTITION BY site_id, data_date, is_old, is_heeded
               ORDER BY is_date_completed DESC, updated_at DESC, record_position DESC) AS keep_state,
           record_position IN (0, 25000) AND data_date BETWEEN DATE '1900-01-01' AND DATE '9999-12-31' AS placeholders
    FROM judged
),
by_rule AS (
    SELECT *, unnest(['zero_rows', 'superseded_rows', 'keep_latest', 'keep_state', 'placeholders']) AS rule,
           (is_old AND unnest([zero_rows, superseded_rows, keep_latest, keep_state, placeholders])) IS TRUE AS goes
    FROM verdicts
)
SELECT site_id, rule, count(*) AS log_rows, count(*) FILTER (goes) AS deleted_rows,
       count(DISTINCT data_date) FILTER (is_date_completed)
           - count(DISTINCT data_date) FILTER (is_date_completed AND NOT goes) AS reopened_dates
FROM by_rule GROUP BY site_id, rule
