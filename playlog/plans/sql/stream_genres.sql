SELECT artist_id, artist_name, artist_genre, NULL::TIMESTAMP AS first_fetched_at FROM genres
UNION ALL
SELECT artist_id, artist_name, artist_genre, fetched_at
FROM {{flatten_artists}} ANTI JOIN genres USING (artist_id)
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY fetched_at, listener_id) = 1
