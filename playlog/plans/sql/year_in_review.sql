WITH fact AS (
    SELECT *, year(played_date)::INT AS year,
           min(year) OVER (PARTITION BY listener_id, artist_id) AS artist_since,
           count(*) OVER (PARTITION BY listener_id, year, artist_id) AS artist_plays,
           count(*) OVER (PARTITION BY listener_id, year, track_id) AS track_plays,
           count(*) OVER (PARTITION BY listener_id, year, genre) AS genre_plays,
           count(*) OVER (PARTITION BY listener_id, played_date) AS day_plays
    FROM {{counted_with_genre}}
)
SELECT f.listener_id, year, count(*) AS play_count, sum(song_duration_ms) / 60000 AS minutes,
       count(DISTINCT played_date) AS active_days, count(DISTINCT artist_id) AS artist_count,
       count(DISTINCT artist_id) FILTER (artist_since = year) AS new_artists,
       any_value(artist_id ORDER BY artist_plays DESC, artist_id) AS top_artist_id,
       any_value(track_id ORDER BY track_plays DESC, track_id) AS top_track_id,
       any_value(genre ORDER BY genre_plays DESC, genre) AS top_genre,
       first(played_date ORDER BY day_plays DESC, played_date) AS busiest_date,
       max(played_date - greatest(streak_start, make_date(year, 1, 1))) + 1 AS longest_streak
FROM fact f JOIN {{listening_streaks}} s
    ON s.listener_id = f.listener_id AND played_date BETWEEN streak_start AND streak_end
GROUP BY f.listener_id, year
