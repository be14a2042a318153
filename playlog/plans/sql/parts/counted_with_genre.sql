-- Counted plays with their genre; null where it is unknown or empty.
SELECT c.*, nullif(g.artist_genre, '') AS genre
FROM {{counted}} c LEFT JOIN genres g USING (artist_id)
