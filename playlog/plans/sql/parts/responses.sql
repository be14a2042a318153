-- Every distinct response of the three feeds, and whether it failed.
SELECT DISTINCT listener_id, feed, coalesce(fetched_at, sync_started_at) AS moment, page_no,
       http_status, payload,
       http_status <> 200
           OR json_type(try_cast(payload AS JSON)) IS DISTINCT FROM 'OBJECT' AS failed
FROM (
    SELECT *, 'play_responses' AS feed FROM play_responses
    UNION ALL BY NAME
    SELECT *, 'artist_responses' AS feed FROM artist_responses
    UNION ALL BY NAME
    SELECT *, 'library_responses' AS feed FROM library_responses
)
