WITH timed AS (
    SELECT *, (epoch_us(lead(played_at_utc) OVER (PARTITION BY listener_id ORDER BY played_at_utc))
               - epoch_us(played_at_utc)) / 1000 AS gap_ms
    FROM {{counted}}
    WHERE source = 'native'
)
SELECT track_id, count(*) AS judged_plays,
       count(*) FILTER (gap_ms < least(30000, song_duration_ms)) AS skips,
       skips / judged_plays AS skip_rate,
       avg(least(gap_ms / song_duration_ms, 1)) AS mean_heard_share
FROM timed
WHERE track_id IS NOT NULL AND song_duration_ms > 0 AND gap_ms <= 30 * 60000
GROUP BY track_id
