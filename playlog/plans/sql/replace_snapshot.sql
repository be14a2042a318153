SELECT * FROM {{refresh_saved_tracks}}
