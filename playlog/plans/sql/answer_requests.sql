WITH given AS (
    SELECT DISTINCT request_id, listener_id, query_name, try_cast(arguments AS JSON) AS body,
           CASE WHEN regexp_full_match(body ->> 'start_date', '\d{4}-\d\d-\d\d')
                THEN try_cast(body ->> 'start_date' AS DATE) END AS start_date,
           CASE WHEN regexp_full_match(body ->> 'end_date', '\d{4}-\d\d-\d\d')
                THEN try_cast(body ->> 'end_date' AS DATE) END AS end_date,
           CASE WHEN (body ->> 'limit') IS NULL THEN 20
                WHEN json_type(body -> 'limit') = 'UBIGINT'
                THEN try_cast(body ->> 'limit' AS UBIGINT) END AS most,
           body ->> 'artist_filter' AS artist_filter,
           body ->> 'artist_name_or_id' AS search
    FROM query_requests
), valid AS (
    SELECT * FROM given
    WHERE json_type(body) = 'OBJECT' AND CASE
        WHEN query_name = 'date_range_available' THEN true
        WHEN query_name = 'artist_genres' THEN search IS NOT NULL
        WHEN start_date IS NULL OR end_date IS NULL THEN false
        WHEN query_name IN ('total_listens', 'listening_activity_by_date') THEN true
        WHEN query_name IN ('top_artists', 'top_songs', 'top_genres', 'recent_tracks')
            THEN most IS NOT NULL END
), ranged AS (
    SELECT * FROM valid JOIN plays USING (listener_id)
    WHERE played_date_utc BETWEEN start_date AND end_date
), results AS (
    SELECT request_id, 1 AS n, min_date, max_date
    FROM valid LEFT JOIN {{date_range_available}} USING (listener_id)
    WHERE query_name = 'date_range_available'
    UNION ALL BY NAME
    SELECT request_id, 1 AS n, count(played_at_utc) AS total_plays,
           count(DISTINCT played_date_utc) AS days_listened
    FROM valid v LEFT JOIN ranged USING (request_id)
    WHERE v.query_name = 'total_listens'
    GROUP BY request_id
    UNION ALL BY NAME
    SELECT request_id, played_date_utc AS date, count(*) AS play_count,
           row_number() OVER (PARTITION BY request_id ORDER BY played_date_utc) AS n
    FROM ranged WHERE query_name = 'listening_activity_by_date'
    GROUP BY request_id, played_date_utc
    UNION ALL BY NAME
    SELECT request_id, artist_name, artist_id, count(*) AS play_count,
           count(DISTINCT played_date_utc) AS days_played,
           row_number() OVER (
               PARTITION BY request_id ORDER BY count(*) DESC, artist_name, artist_id) AS n
    FROM ranged WHERE query_name = 'top_artists'
    GROUP BY request_id, most, artist_name, artist_id QUALIFY n <= most
    UNION ALL BY NAME
    SELECT request_id, song_name, artist_name, track_id, count(*) AS play_count,
           row_number() OVER (
               PARTITION BY request_id
               ORDER BY count(*) DESC, song_name, artist_name, track_id) AS n
    FROM ranged WHERE query_name = 'top_songs'
    GROUP BY request_id, most, song_name, artist_name, track_id QUALIFY n <= most
    UNION ALL BY NAME
    SELECT request_id, artist_genre AS genre, count(*) AS play_count,
           row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, artist_genre) AS n
    FROM ranged JOIN genres USING (artist_id)
    WHERE query_name = 'top_genres' AND artist_genre <> ''
    GROUP BY request_id, most, artist_genre QUALIFY n <= most
    UNION ALL BY NAME
    SELECT request_id, played_at_utc, played_date_utc, song_name, artist_name,
           row_number() OVER (PARTITION BY request_id ORDER BY played_at_utc DESC) AS n
    FROM ranged
    WHERE query_name = 'recent_tracks' AND (coalesce(artist_filter, '') = ''
        OR lower(artist_name) LIKE '%' || lower(artist_filter) || '%' ESCAPE '\')
    QUALIFY n <= most
    UNION ALL BY NAME
    SELECT request_id, artist_id, artist_name, artist_genre,
           row_number() OVER (PARTITION BY request_id ORDER BY artist_id) AS n
    FROM valid, genres
    WHERE query_name = 'artist_genres' AND (artist_id = search
        OR lower(artist_name) LIKE '%' || lower(search) || '%' ESCAPE '\')
)
SELECT request_id, coalesce(n, 0)::INT AS position,
       CASE WHEN n IS NOT NULL THEN 'ok'
            WHEN request_id IN (SELECT request_id FROM valid) THEN 'empty'
            ELSE 'error' END AS status,
       min_date, max_date, total_plays, days_listened, date, play_count, days_played, artist_id,
       artist_name, song_name, track_id, genre, artist_genre, played_at_utc, played_date_utc
FROM given LEFT JOIN results USING (request_id)
