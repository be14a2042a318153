SELECT listener_id, song_name, artist_name, song_link,
       min(album_name) AS album_name, min(artist_genre) AS artist_genre,
       max(artist_id) AS artist_id, count(*) AS times_song_listened,
       max(played_date) AS song_last_listened_date
FROM {{listening_activity}}
GROUP BY ALL
