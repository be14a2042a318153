WITH marked AS (
    SELECT *, played_at_utc - lag(played_at_utc) OVER (
                  PARTITION BY listener_id ORDER BY played_at_utc) > INTERVAL 30 MINUTE AS starts
    FROM {{latest_polled}}
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listener_id ORDER BY played_at_utc)
                  AS session_no
    FROM marked
)
SELECT listener_id, min(played_at_utc) AS started_at, max(played_at_utc) AS last_played_at,
       count(*) AS play_count
FROM numbered
GROUP BY listener_id, session_no
