SELECT *,
       play_count / sum(play_count) OVER (PARTITION BY listener_id, month_start) AS share,
       sum(play_count) OVER (PARTITION BY month_start, genre)
           / sum(play_count) OVER (PARTITION BY month_start) AS overall_share
FROM (
    SELECT listener_id, date_trunc('month', played_date)::DATE AS month_start, genre,
           count(*) AS play_count
    FROM {{counted_with_genre}}
    GROUP BY ALL
)
