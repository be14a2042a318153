-- The last item for each track within each sync.
SELECT listener_id, track_id, song_name, artist_name, album_name, added_at_utc, sync_started_at
FROM {{flatten_saved_tracks}}
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id, sync_started_at, track_id ORDER BY page_no DESC, position DESC) = 1
