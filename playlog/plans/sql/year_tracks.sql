SELECT listener_id, year(played_at)::INT AS year, track_id,
       (row_number() OVER (
           PARTITION BY listener_id, year ORDER BY min(played_at), track_id))::INT AS position,
       min(played_at) AS first_played_at,
       max(song_name) AS song_name, max(artist_name) AS artist_name
FROM {{counted}}
WHERE track_id IS NOT NULL
GROUP BY listener_id, year, track_id
