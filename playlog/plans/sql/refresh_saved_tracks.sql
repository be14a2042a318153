WITH deciding AS (
    SELECT * FROM {{syncs}}
    WHERE denied OR complete
    QUALIFY sync_started_at = max(sync_started_at) OVER (PARTITION BY listener_id)
)
SELECT * FROM saved_tracks ANTI JOIN deciding USING (listener_id)
UNION ALL
SELECT t.* FROM {{synced_tracks}} t JOIN deciding USING (listener_id, sync_started_at)
WHERE complete
