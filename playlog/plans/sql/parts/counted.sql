-- The plays that are not excluded, with their local time.
SELECT *,
       timezone('America/Chicago', timezone('UTC', played_at_utc)) AS played_at,
       played_at::DATE AS played_date
FROM {{stg_songs}}
