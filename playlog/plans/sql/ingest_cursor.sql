SELECT listener_id,
       coalesce(max_date, TIMESTAMP '2025-04-30 17:00:00' - INTERVAL 90 DAY) AS cursor_at,
       epoch_ms(date_trunc('second', cursor_at)) AS cursor_ms,
       max_date IS NULL AS is_first_run
FROM {{date_range_available}}
FULL JOIN (SELECT DISTINCT listener_id FROM play_responses) USING (listener_id)
