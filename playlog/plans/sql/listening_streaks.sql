WITH days AS (
    SELECT listener_id, played_date,
           played_date - (row_number() OVER (PARTITION BY listener_id ORDER BY played_date))::INT
               AS anchor
    FROM {{daily_minutes}}
)
SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY anchor) AS streak_group,
       min(played_date) AS streak_start, max(played_date) AS streak_end, count(*) AS streak_length
FROM days
GROUP BY listener_id, anchor
