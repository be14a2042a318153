SELECT listener_id, played_date, count(*) AS play_count,
       sum(song_duration_ms)::BIGINT AS duration_ms, sum(song_duration_ms) / 60000 AS minutes
FROM {{counted}}
GROUP BY ALL
