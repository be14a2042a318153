SELECT *,
       CASE WHEN last_listened_time >= '2025-04-28' THEN last_listened_time
            ELSE date_trunc('week', last_listened_time) + INTERVAL 6 DAY END AS current_week
FROM {{month_artists}}
ANTI JOIN (SELECT * FROM {{counted}} WHERE played_date < '2025-04-01')
USING (listener_id, artist_id)
