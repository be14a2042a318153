SELECT CASE grouping(year, month, genre)
           WHEN 7 THEN 'all' WHEN 3 THEN 'year' WHEN 1 THEN 'year_month'
           WHEN 6 THEN 'genre' WHEN 2 THEN 'year_genre' ELSE 'year_month_genre' END AS level,
       year, month, genre, count(*) AS play_count, sum(song_duration_ms) / 60000 AS minutes,
       count(DISTINCT listener_id) AS listeners, count(DISTINCT track_id) AS track_count
FROM (
    SELECT *, year(played_date)::INT AS year, month(played_date)::INT AS month
    FROM {{counted_with_genre}}
)
GROUP BY ROLLUP (year, month), ROLLUP (genre)
HAVING count(*) > 0
