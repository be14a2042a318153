SELECT * FROM plays ANTI JOIN excluded_plays USING (listener_id, played_at_utc)
