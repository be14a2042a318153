SELECT listener_id, song_name, artist_name, album_name, artist_genre, song_link,
       times_song_listened, times_artist_listened, song_last_listened_date
FROM {{song_stats}} JOIN {{artist_stats}} USING (listener_id, artist_id)
