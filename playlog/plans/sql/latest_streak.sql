SELECT * FROM {{listening_streaks}}
QUALIFY streak_end = max(streak_end) OVER (PARTITION BY listener_id)
