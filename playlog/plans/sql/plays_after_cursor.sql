SELECT p.*
FROM {{flatten_plays}} p JOIN {{ingest_cursor}} USING (listener_id)
WHERE played_at_utc > cursor_at
