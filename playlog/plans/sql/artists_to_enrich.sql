SELECT *, artist_id IN (SELECT artist_id FROM genres) AS is_known FROM {{distinct_artists}}
