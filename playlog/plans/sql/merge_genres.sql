SELECT artist_id, artist_name, artist_genre,
       TIMESTAMP '2025-04-30 17:00:00' AS last_updated_datetime_utc
FROM {{stream_genres}}
