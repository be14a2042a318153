WITH RECURSIVE tracks AS (
    SELECT DISTINCT track_id, song_link, artist_id, title
    FROM {{named_plays}}
    WHERE track_id IS NOT NULL
), links(track_id, other_id) AS (
    SELECT a.track_id, b.track_id FROM tracks a JOIN tracks b USING (song_link)
    WHERE song_link <> ''
    UNION
    SELECT a.track_id, b.track_id FROM tracks a JOIN tracks b USING (artist_id, title)
), reachable(track_id, other_id) AS (
    SELECT track_id, track_id FROM tracks
    UNION
    SELECT r.track_id, l.other_id FROM reachable r JOIN links l ON l.track_id = r.other_id
)
SELECT r.track_id, min(other_id) AS song_id, count(DISTINCT other_id) AS group_tracks,
       count(*) AS group_plays
FROM reachable r JOIN plays p ON p.track_id = r.other_id
GROUP BY ALL
