SELECT p.*
FROM {{latest_polled}} p JOIN {{ingest_cursor}} USING (listener_id)
WHERE played_at_utc > cursor_at
