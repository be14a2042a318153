SELECT * FROM {{stg_songs}} WHERE played_at_utc > TIMESTAMP '2025-04-30 17:00:00'
