WITH marked AS (
    SELECT *, lag((artist_name, artist_genre)) OVER lookups
                  IS DISTINCT FROM (artist_name, artist_genre)
              OR row_number() OVER lookups = 1 AS changed
    FROM (SELECT DISTINCT * FROM {{flatten_artists}})
    WINDOW lookups AS (PARTITION BY artist_id ORDER BY fetched_at, listener_id)
), numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (
                  PARTITION BY artist_id ORDER BY fetched_at, listener_id))::INT AS version
    FROM marked
), versions AS (
    SELECT artist_id, version, artist_name, artist_genre, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY artist_id ORDER BY version) AS valid_to,
           count(*) AS observations
    FROM numbered
    GROUP BY artist_id, version, artist_name, artist_genre
)
SELECT v.*, CASE WHEN g.artist_id IS NOT NULL
                 THEN v.artist_genre IS NOT DISTINCT FROM g.artist_genre END AS matches_stored
FROM versions v LEFT JOIN genres g USING (artist_id)
