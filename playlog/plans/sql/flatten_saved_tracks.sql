SELECT listener_id, sync_started_at, page_no, position,
       item ->> '$.track.id' AS track_id,
       item ->> '$.track.name' AS song_name,
       item ->> '$.track.artists[0].name' AS artist_name,
       item ->> '$.track.album.name' AS album_name,
       CASE WHEN regexp_full_match(item ->> '$.added_at', {{time_pattern}})
            THEN try_cast(item ->> '$.added_at' AS TIMESTAMP) END AS added_at_utc
FROM (
    SELECT listener_id, sync_started_at, page_no, unnest(items) AS item,
           generate_subscripts(items, 1)::INT - 1 AS position
    FROM (SELECT *, json_extract(body, '$.items[*]') AS items FROM {{library_pages}})
)
