WITH rejects(feed, unit, reason, listener_id) AS (
    SELECT feed, 'response',
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN failed THEN 'malformed'
                WHEN feed = 'artist_responses' AND (try_cast(payload AS JSON) ->> '$.id') IS NULL
                THEN 'no_id' END,
           listener_id
    FROM {{responses}}
    UNION ALL
    SELECT 'play_responses', 'item', 'bad_time', listener_id
    FROM {{poll_items}} WHERE played_at_utc IS NULL
    GROUP BY listener_id, fetched_at, position
    UNION ALL
    SELECT 'library_responses', 'item', 'no_id', listener_id
    FROM {{flatten_saved_tracks}} WHERE track_id IS NULL
    GROUP BY listener_id, sync_started_at, page_no, position
    UNION ALL
    SELECT 'library_responses', 'sync',
           CASE WHEN denied THEN 'denied' WHEN NOT complete THEN 'incomplete' END, listener_id
    FROM {{syncs}}
    UNION ALL
    SELECT 'batch_files', 'file', status, listener_id
    FROM {{check_batch_files}} WHERE status NOT IN ('ok', 'empty')
    UNION ALL
    SELECT 'archive_files', 'file',
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN count(f[1]) > count(played_at_utc)
                    OR count(f[2]) > count(played_date_utc)
                    OR count(nullif(f[5], '')) > count(song_duration_ms) THEN 'bad_value'
                WHEN count(played_at_utc) < count(position) THEN 'null_key' END,
           listener_id
    FROM {{csv_files}} LEFT JOIN {{csv_records}} USING (listener_id, file_path)
    WHERE file_path IS NOT NULL
    GROUP BY listener_id, file_path, well_formed
)
SELECT feed, unit, reason, count(*) AS rejected, count(DISTINCT listener_id) AS listeners
FROM rejects
WHERE reason IS NOT NULL
GROUP BY ALL
