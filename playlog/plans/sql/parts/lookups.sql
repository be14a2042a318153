-- The usable artist lookups.
SELECT listener_id, fetched_at, requested_id,
       body ->> '$.id' AS artist_id,
       body ->> '$.name' AS artist_name,
       body ->> '$.genres[0]' AS artist_genre
FROM (SELECT *, try_cast(payload AS JSON) AS body FROM artist_responses)
WHERE http_status = 200 AND json_type(body) = 'OBJECT'
