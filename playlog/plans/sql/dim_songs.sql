SELECT listener_id, played_at_utc, played_at AS played_at_ct, played_date AS played_date_ct,
       song_name, artist_name, song_duration_ms, song_link, album_art_link, album_name, album_id,
       artist_id, track_id,
       timezone('America/Chicago', timezone('UTC', last_updated_datetime_utc))
           AS last_updated_datetime_ct,
       source
FROM {{counted}}
