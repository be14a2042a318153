SELECT DISTINCT listener_id, artist_name, artist_id,
       count(artist_id) OVER artist AS times_listened,
       max(played_at) OVER artist AS last_listened_time
FROM {{counted}}
WHERE played_date BETWEEN '2025-04-01' AND '2025-04-30'
WINDOW artist AS (PARTITION BY listener_id, artist_id)
