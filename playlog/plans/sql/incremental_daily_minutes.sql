WITH steps AS (
    SELECT listener_id,
           timezone('America/Chicago', timezone('UTC', played_at_utc))::DATE AS played_date,
           max(CASE WHEN e.listener_id IS NOT NULL THEN 3
                    WHEN last_updated_datetime_utc < '2025-04-01' THEN 1
                    ELSE 2 END) AS last_step
    FROM plays LEFT JOIN excluded_plays e USING (listener_id, played_at_utc)
    GROUP BY ALL
)
SELECT * FROM {{stream_daily_minutes}} JOIN steps USING (listener_id, played_date)
