SELECT listener_id, streak_start, streak_end, streak_length,
       max(streak_length) OVER listener AS longest_streak, count(*) OVER listener AS streak_count
FROM {{listening_streaks}}
WINDOW listener AS (PARTITION BY listener_id)
QUALIFY streak_end = max(streak_end) OVER listener
