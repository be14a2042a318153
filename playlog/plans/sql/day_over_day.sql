WITH days AS (
    SELECT *, lag(duration_ms) OVER (PARTITION BY listener_id ORDER BY played_date) AS previous,
           (duration_ms - previous)::HUGEINT AS change
    FROM {{daily_minutes}}
)
SELECT * EXCLUDE (previous, change),
       previous / 60000 AS previous_minutes,
       change / 60000 AS change_in_mins,
       sign(change * previous)
           * ((20000 * abs(change) + abs(previous)) // nullif(2 * abs(previous), 0))
           / 100 AS pct_change
FROM days
