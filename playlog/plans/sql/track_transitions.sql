WITH steps AS (
    SELECT track_id, lead(track_id) OVER timeline AS next_track_id,
           lead(played_at_utc) OVER timeline - played_at_utc AS gap
    FROM {{counted}}
    WINDOW timeline AS (PARTITION BY listener_id ORDER BY played_at_utc)
)
SELECT track_id,
       (row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id))::INT
           AS rank,
       next_track_id, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS share
FROM steps
WHERE track_id <> next_track_id AND gap <= INTERVAL 30 MINUTE
GROUP BY track_id, next_track_id
QUALIFY rank <= 5
