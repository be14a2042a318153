SELECT listener_id,
       rpad(dayname(played_at), 9, ' ') AS played_at_day_of_week,
       strftime(played_at, '%w_%a') AS day_num,
       hour(played_at)::INT AS played_at_hour,
       sum(song_duration_ms) / 60000 AS song_duration_mins
FROM {{counted}}
GROUP BY ALL
