SELECT listener_id, played_at_utc, played_at_utc::DATE AS played_date_utc,
       item ->> '$.track.name' AS song_name,
       item ->> '$.track.album.artists[0].name' AS artist_name,
       try_cast(item ->> '$.track.duration_ms' AS INT) AS song_duration_ms,
       item ->> '$.track.external_urls.web' AS song_link,
       item ->> '$.track.album.images[1].url' AS album_art_link,
       item ->> '$.track.album.name' AS album_name,
       item ->> '$.track.album.id' AS album_id,
       artist_id,
       item ->> '$.track.id' AS track_id,
       fetched_at AS last_updated_datetime_utc,
       position
FROM {{poll_items}}
WHERE played_at_utc IS NOT NULL
