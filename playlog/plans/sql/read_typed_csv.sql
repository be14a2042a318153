SELECT * FROM saved_tracks
