WITH chart AS (
    SELECT date_trunc('week', played_date)::DATE AS week_start,
           (row_number() OVER (
               PARTITION BY week_start
               ORDER BY count(*) DESC, count(DISTINCT listener_id) DESC, artist_id))::INT AS rank,
           artist_id, count(*) AS play_count, count(DISTINCT listener_id) AS listeners
    FROM {{counted}}
    WHERE artist_id IS NOT NULL
    GROUP BY week_start, artist_id
    QUALIFY rank <= 20
)
SELECT c.*, min(e.rank) FILTER (e.week_start = c.week_start - 7) AS previous_rank,
       count(*) AS weeks_on_chart, min(e.rank) AS peak_rank
FROM chart c JOIN chart e ON e.artist_id = c.artist_id AND e.week_start <= c.week_start
GROUP BY ALL
