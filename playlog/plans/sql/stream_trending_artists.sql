SELECT time_bucket(INTERVAL 6 HOUR, played_at_utc) - to_hours(earlier) AS period_start,
       (row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, artist_id))::INT
           AS rank,
       artist_id, count(*) AS play_count
FROM (SELECT DISTINCT listener_id, played_at_utc, artist_id FROM {{flatten_plays}}),
     range(0, 24, 6) periods(earlier)
WHERE artist_id IS NOT NULL
GROUP BY period_start, artist_id
QUALIFY rank <= 20
