WITH weeks AS (
    SELECT listener_id, played_date + age::INT AS end_date,
           count(*) FILTER (age < 7) AS active_days,
           coalesce(sum(duration_ms) FILTER (age < 7), 0) AS this_week,
           coalesce(sum(duration_ms) FILTER (age >= 7), 0) AS last_week
    FROM {{daily_minutes}}, range(14) ages(age)
    GROUP BY ALL
)
SELECT listener_id, end_date, active_days,
       this_week / 60000 AS minutes, last_week / 60000 AS previous_minutes,
       (this_week - last_week) / 60000 AS change_in_mins,
       100 * (this_week - last_week) / nullif(last_week, 0) AS pct_change
FROM weeks
WHERE active_days > 0
