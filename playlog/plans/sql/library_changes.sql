WITH newest AS (
    SELECT listener_id, max(sync_started_at) AS sync_started_at
    FROM {{syncs}}
    WHERE complete
    GROUP BY ALL
), fetched AS (
    SELECT * EXCLUDE (sync_started_at)
    FROM {{synced_tracks}} SEMI JOIN newest USING (listener_id, sync_started_at)
), stored AS (
    SELECT * EXCLUDE (last_updated_datetime_utc)
    FROM saved_tracks SEMI JOIN newest USING (listener_id)
)
SELECT listener_id, track_id, 'added' AS change, song_name, added_at_utc
FROM fetched ANTI JOIN stored USING (listener_id, track_id)
UNION ALL
SELECT listener_id, track_id, 'removed', song_name, added_at_utc
FROM stored ANTI JOIN fetched USING (listener_id, track_id)
UNION ALL
SELECT listener_id, track_id, 'changed', song_name, added_at_utc
FROM (FROM fetched EXCEPT FROM stored) SEMI JOIN stored USING (listener_id, track_id)
