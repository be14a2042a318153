WITH flagged AS (
    SELECT listener_id, played_at_utc, played_at, source,
           count(*) OVER (PARTITION BY listener_id, played_at) > 1 AS key_unique,
           song_name IS NULL AS song_name_not_null,
           artist_name IS NULL AS artist_name_not_null,
           song_duration_ms IS NULL AND source = 'native' AS duration_not_null,
           song_duration_ms <= 0 AS duration_positive,
           played_at_utc > TIMESTAMP '2025-04-30 17:00:00' AS not_future
    FROM {{counted}}
)
SELECT listener_id, played_at_utc, check_name, played_at, source
FROM flagged UNPIVOT (fails FOR check_name IN (
    key_unique, song_name_not_null, artist_name_not_null,
    duration_not_null, duration_positive, not_future))
WHERE fails
