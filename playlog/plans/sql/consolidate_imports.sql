WITH details AS (
    UNPIVOT (
        SELECT track_id, song_link, album_art_link, album_name, album_id, artist_id,
               CASE WHEN song_duration_ms > 0 THEN lpad(song_duration_ms::TEXT, 10, '0') END AS ms
        FROM plays WHERE track_id IS NOT NULL
    ) ON COLUMNS(* EXCLUDE (track_id)) INTO NAME detail VALUE value
), usual AS (
    SELECT track_id AS matched_track_id, map(list(detail), list(value)) AS value_of
    FROM (
        SELECT * FROM details GROUP BY track_id, detail, value
        QUALIFY row_number() OVER (PARTITION BY track_id, detail ORDER BY count(*) DESC, value) = 1
    )
    GROUP BY track_id
), completed AS (
    SELECT p.* REPLACE (
               coalesce(song_duration_ms, value_of['ms']::INT) AS song_duration_ms,
               coalesce(song_link, value_of['song_link']) AS song_link,
               coalesce(album_art_link, value_of['album_art_link']) AS album_art_link,
               coalesce(album_name, value_of['album_name']) AS album_name,
               coalesce(album_id, value_of['album_id']) AS album_id,
               coalesce(artist_id, value_of['artist_id']) AS artist_id,
               coalesce(track_id, matched_track_id) AS track_id),
           matched_track_id IS NOT NULL AS was_matched
    FROM plays p
    LEFT JOIN {{match_imported_plays}} USING (listener_id, played_at_utc)
    LEFT JOIN usual USING (matched_track_id)
), flagged AS (
    SELECT listener_id, played_at_utc FROM excluded_plays
    UNION
    SELECT listener_id, played_at_utc FROM {{cross_source_duplicates}}
    UNION
    SELECT listener_id, i.played_at_utc
    FROM completed i JOIN plays n USING (listener_id, track_id)
    WHERE i.source = 'import' AND n.source = 'native'
      AND abs(epoch_us(i.played_at_utc) - epoch_us(n.played_at_utc)) <= 30000000
)
SELECT c.*, f.listener_id IS NOT NULL AS is_excluded
FROM completed c
LEFT JOIN flagged f ON c.listener_id = f.listener_id AND c.played_at_utc = f.played_at_utc
