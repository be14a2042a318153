WITH fact AS {{counted_with_genre}},
periods(period, first_day) AS (VALUES
    ('week', DATE '2025-04-28'), ('month', DATE '2025-04-01'),
    ('year', DATE '2025-01-01'), ('all_time', DATE '-infinity'))
SELECT l.listener_id, period, count(played_at) AS play_count,
       coalesce(sum(song_duration_ms), 0) / 60000 AS minutes,
       count(DISTINCT played_date) AS active_days, count(DISTINCT track_id) AS track_count,
       count(DISTINCT artist_id) AS artist_count, count(DISTINCT album_id) AS album_count,
       count(DISTINCT genre) AS genre_count
FROM (SELECT DISTINCT listener_id FROM fact) l
CROSS JOIN periods
LEFT JOIN fact f
    ON f.listener_id = l.listener_id AND played_date BETWEEN first_day AND '2025-04-30'
GROUP BY ALL
