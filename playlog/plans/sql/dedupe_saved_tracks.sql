SELECT * EXCLUDE (sync_started_at), TIMESTAMP '2025-04-30 17:00:00' AS last_updated_datetime_utc
FROM {{synced_tracks}}
QUALIFY sync_started_at = max(sync_started_at) OVER (PARTITION BY listener_id, track_id)
