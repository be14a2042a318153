WITH week AS (
    SELECT * FROM plays WHERE played_date_utc BETWEEN '2025-04-21' AND '2025-04-27'
), lines(listener_id, section, rank, label, value) AS (
    SELECT listener_id, 'total', 1, 'total_plays', count(*) FROM week GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'total', 2, 'days_listened', count(DISTINCT played_date_utc)
    FROM week GROUP BY listener_id
    UNION ALL
    SELECT listener_id, 'day', isodow(played_date_utc), played_date_utc::TEXT, count(*)
    FROM week GROUP BY listener_id, played_date_utc
    UNION ALL
    SELECT listener_id, 'artist',
           row_number() OVER (
               PARTITION BY listener_id ORDER BY count(*) DESC, artist_name, artist_id),
           artist_name, count(*)
    FROM week GROUP BY listener_id, artist_name, artist_id
    UNION ALL
    SELECT listener_id, 'song',
           row_number() OVER (
               PARTITION BY listener_id ORDER BY count(*) DESC, song_name, artist_name, track_id),
           song_name, count(*)
    FROM week GROUP BY listener_id, song_name, artist_name, track_id
    UNION ALL
    SELECT listener_id, 'genre',
           row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_genre),
           artist_genre, count(*)
    FROM week JOIN genres USING (artist_id)
    WHERE artist_genre <> '' GROUP BY listener_id, artist_genre
)
SELECT listener_id, DATE '2025-04-21' AS week_start, section, rank::INT AS rank, label, value
FROM lines
WHERE rank <= 20
