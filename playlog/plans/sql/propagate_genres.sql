WITH RECURSIVE links AS {{credits}},
labelled(artist_id, genre, assigned_round) USING KEY (artist_id) AS (
    SELECT artist_id, artist_genre, 0 FROM genres WHERE artist_genre <> ''
    UNION ALL
    SELECT other_id, genre, assigned_round + 1
    FROM labelled JOIN links USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.labelled)
    GROUP BY other_id, genre, assigned_round
    QUALIFY row_number() OVER (PARTITION BY other_id ORDER BY count(*) DESC, genre) = 1
)
SELECT * FROM (SELECT DISTINCT artist_id FROM links) LEFT JOIN labelled USING (artist_id)
