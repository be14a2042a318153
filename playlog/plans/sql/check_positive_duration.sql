SELECT * FROM {{stg_songs}} WHERE song_duration_ms <= 0
