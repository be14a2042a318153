WITH RECURSIVE links AS {{credits}},
artists AS (
    SELECT artist_id, count(*) - 1 AS collaborators FROM links GROUP BY ALL
), reached(artist_id, distance, via_artist_id) USING KEY (artist_id) AS (
    (SELECT artist_id, 0, NULL::TEXT FROM artists ORDER BY collaborators DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT other_id, min(distance) + 1, min(artist_id)
    FROM reached JOIN links USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM artists LEFT JOIN reached USING (artist_id)
