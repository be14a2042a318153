WITH quarters AS (
    SELECT listener_id, date_trunc('quarter', played_date)::DATE AS quarter_start,
           count(*) AS play_count, count(DISTINCT artist_id) AS artist_count,
           coalesce(sum(song_duration_ms), 0) / 60000 AS minutes
    FROM {{counted}}
    GROUP BY ALL
)
SELECT q.*, p.minutes AS previous_quarter_minutes, y.minutes AS year_ago_minutes,
       sum(q.minutes) OVER (
           PARTITION BY q.listener_id, year(q.quarter_start) ORDER BY q.quarter_start
       ) AS year_to_date_minutes
FROM quarters q
LEFT JOIN quarters p
    ON p.listener_id = q.listener_id AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH
LEFT JOIN quarters y
    ON y.listener_id = q.listener_id AND y.quarter_start = q.quarter_start - INTERVAL 1 YEAR
