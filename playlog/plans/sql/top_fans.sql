SELECT *, count(*) OVER (PARTITION BY year, artist_id) AS audience,
       rank() OVER (PARTITION BY year, artist_id ORDER BY play_count DESC) AS fan_rank,
       100 * fan_rank / audience AS top_percent
FROM (
    SELECT listener_id, year(played_date)::INT AS year, artist_id, count(*) AS play_count
    FROM {{counted}}
    WHERE artist_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY listener_id, year ORDER BY play_count DESC, artist_id) = 1
