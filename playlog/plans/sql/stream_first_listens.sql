SELECT listener_id, artist_id, min(played_at_utc) AS first_played_at,
       max(played_at_utc) AS last_played_at, count(DISTINCT played_at_utc) AS times_listened
FROM {{flatten_plays}} ANTI JOIN {{stg_songs}} USING (listener_id, artist_id)
WHERE artist_id IS NOT NULL
GROUP BY ALL
