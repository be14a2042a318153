SELECT * FROM {{stg_songs}}
WHERE source = 'native' AND (song_name IS NULL OR artist_name IS NULL OR song_duration_ms IS NULL)
