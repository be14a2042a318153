SELECT listener_id,
       (row_number() OVER (
           PARTITION BY listener_id ORDER BY count(*) DESC, max(played_at_utc) DESC))::INT AS rank,
       track_id, last(song_name ORDER BY played_at_utc) AS song_name,
       last(artist_name ORDER BY played_at_utc) AS artist_name,
       count(*) AS play_count, max(played_at_utc) AS last_played_at
FROM {{counted}} ANTI JOIN saved_tracks USING (listener_id, track_id)
WHERE track_id IS NOT NULL
GROUP BY listener_id, track_id
HAVING count(*) >= 2
QUALIFY rank <= 20
