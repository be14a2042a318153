-- Each polled play once, as its latest poll has it.
SELECT * EXCLUDE (position)
FROM {{flatten_plays}}
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at_utc ORDER BY last_updated_datetime_utc DESC, position) = 1
