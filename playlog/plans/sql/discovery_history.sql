WITH plays_of_artists AS (
    SELECT *, min(played_date) OVER (PARTITION BY listener_id, artist_id) AS discovered
    FROM {{counted}}
    WHERE artist_id IS NOT NULL
), marked AS (
    SELECT *, bool_or(played_date - discovered BETWEEN 1 AND 30)
                  OVER (PARTITION BY listener_id, artist_id) AS revisited
    FROM plays_of_artists
), months AS (
    SELECT listener_id, date_trunc('month', played_date)::DATE AS month_start,
           count(DISTINCT artist_id) AS artist_count,
           count(DISTINCT artist_id) FILTER (played_date = discovered) AS new_artists,
           count(DISTINCT artist_id) FILTER (played_date = discovered AND revisited)
               AS revisited_artists
    FROM marked
    GROUP BY ALL
)
SELECT *, (sum(new_artists) OVER (PARTITION BY listener_id ORDER BY month_start))::BIGINT
              AS known_artists
FROM months
