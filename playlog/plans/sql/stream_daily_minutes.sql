SELECT * EXCLUDE (duration_ms) FROM {{daily_minutes}}
