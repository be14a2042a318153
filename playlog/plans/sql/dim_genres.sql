SELECT artist_id, artist_name, artist_genre,
       timezone('America/Chicago', timezone('UTC', last_updated_datetime_utc))
           AS last_updated_datetime_ct
FROM genres
