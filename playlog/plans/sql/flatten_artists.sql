SELECT * EXCLUDE (requested_id) FROM {{lookups}} WHERE artist_id IS NOT NULL
