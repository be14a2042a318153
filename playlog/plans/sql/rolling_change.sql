WITH days AS (
    SELECT *, round(rolling_minutes * 100)::HUGEINT AS mean,
           lag(mean) OVER (PARTITION BY listener_id ORDER BY played_date) AS previous,
           mean - previous AS change
    FROM {{rolling_average}}
)
SELECT * EXCLUDE (mean, previous, change),
       change / 100 AS rolling_change_in_mins,
       sign(change * previous)
           * ((20000 * abs(change) + abs(previous)) // nullif(2 * abs(previous), 0))
           / 100 AS rolling_pct_change
FROM days
