WITH batch AS {{extract_recent_plays}},
log AS (
    SELECT listener_id, played_at_utc, artist_id, false AS is_new FROM plays
    UNION ALL
    SELECT listener_id, played_at_utc, artist_id, true FROM batch
), marked AS (
    SELECT l.*, g.artist_genre,
           NOT EXISTS (
               SELECT 1 FROM excluded_plays e
               WHERE e.listener_id = l.listener_id AND e.played_at_utc = l.played_at_utc) AS counts
    FROM log l LEFT JOIN {{refresh_genres}} g USING (artist_id)
), libraries AS (
    SELECT listener_id FROM saved_tracks ANTI JOIN batch USING (listener_id)
    UNION ALL
    SELECT listener_id FROM {{refresh_saved_tracks}} SEMI JOIN batch USING (listener_id)
)
SELECT listener_id,
       count(*) FILTER (is_new) AS new_plays,
       count(*) AS stored_plays,
       max(played_at_utc) AS cursor_at,
       count(*) FILTER (counts) AS fact_rows,
       count(artist_genre) FILTER (counts) AS rows_with_genre,
       (SELECT count(*) FROM libraries s WHERE s.listener_id = m.listener_id) AS saved_count
FROM marked m
GROUP BY listener_id
