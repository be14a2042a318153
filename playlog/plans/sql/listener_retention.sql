WITH active AS (
    SELECT DISTINCT listener_id, date_trunc('month', played_date)::DATE AS month,
           min(month) OVER (PARTITION BY listener_id) AS cohort_month
    FROM {{counted}}
    WHERE source = 'native' AND played_at_utc <= '2025-04-30 17:00:00'
), offsets AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-04-01')))::INT
                  AS month_offset
    FROM active
)
SELECT cohort_month, month_offset, count(DISTINCT listener_id) AS cohort_size,
       count(*) FILTER (date_diff('month', cohort_month, month) = month_offset)
           AS active_listeners,
       active_listeners / cohort_size AS retention
FROM offsets
GROUP BY cohort_month, month_offset
