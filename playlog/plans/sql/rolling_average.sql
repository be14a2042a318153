WITH days AS (
    SELECT *, sum(duration_ms) OVER recent AS total, 600 * count(duration_ms) OVER recent AS unit
    FROM {{daily_minutes}}
    WINDOW recent AS (PARTITION BY listener_id ORDER BY played_date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (total, unit),
       sign(total) * ((2 * abs(total) + unit) // nullif(2 * unit, 0)) / 100 AS rolling_minutes
FROM days
