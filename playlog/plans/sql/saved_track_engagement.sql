SELECT listener_id, track_id, count(played_at_utc) AS play_count,
       CASE WHEN added_at_utc IS NOT NULL
            THEN count(*) FILTER (played_at_utc < added_at_utc) END AS plays_before,
       play_count - plays_before AS plays_since,
       max(played_at_utc) AS last_played_at,
       CASE WHEN play_count = 0 THEN 'never_played'
            WHEN last_played_at < TIMESTAMP '2025-04-30 17:00:00' - INTERVAL 90 DAY THEN 'dormant'
            ELSE 'active' END AS status
FROM saved_tracks LEFT JOIN {{counted}} USING (listener_id, track_id)
GROUP BY listener_id, track_id, added_at_utc
