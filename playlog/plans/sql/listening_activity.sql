SELECT listener_id, played_at_utc, played_at_ct AS played_at, played_date_ct AS played_date,
       rpad(dayname(played_at), 9, ' ') AS played_at_day_of_week,
       year(played_at)::INT AS played_at_year,
       month(played_at)::INT AS played_at_month,
       day(played_at)::INT AS played_at_day,
       week(played_date - dayofweek(played_date)::INT)::INT AS played_at_week_number,
       hour(played_at)::INT AS played_at_hour,
       song_name, s.artist_name, artist_genre, song_duration_ms,
       song_duration_ms / 60000 AS song_duration_mins,
       song_link, album_art_link, album_name, album_id, artist_id, track_id,
       last_updated_datetime_ct AS last_updated_datetime, source
FROM {{dim_songs}} s LEFT JOIN genres USING (artist_id)
