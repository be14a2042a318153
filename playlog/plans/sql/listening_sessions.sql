WITH marked AS (
    SELECT *,
           coalesce(played_at_utc - lag(played_at_utc) OVER timeline > INTERVAL 30 MINUTE, true)
               AS starts_session,
           coalesce(track_id <> lag(track_id) OVER timeline, true) AS starts_repeat
    FROM {{counted}}
    WINDOW timeline AS (PARTITION BY listener_id ORDER BY played_at_utc)
), numbered AS (
    SELECT *, count(*) FILTER (starts_session) OVER timeline AS session_no,
           count(*) FILTER (starts_repeat) OVER timeline AS repeat_no
    FROM marked
    WINDOW timeline AS (PARTITION BY listener_id ORDER BY played_at_utc)
)
SELECT listener_id, session_no, min(played_at_utc) AS started_at,
       max(played_at_utc) AS last_played_at, count(*) AS play_count,
       count(DISTINCT artist_id) AS artist_count, sum(song_duration_ms) / 60000 AS minutes,
       first(track_id ORDER BY played_at_utc) AS first_track_id, max(repeats) AS longest_repeat
FROM (
    SELECT *, count(*) OVER (PARTITION BY listener_id, session_no, repeat_no) AS repeats
    FROM numbered
)
GROUP BY ALL
