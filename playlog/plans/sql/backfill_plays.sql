SELECT * FROM plays
UNION ALL
SELECT * EXCLUDE (file_path, position), 'native'
FROM {{read_archive}} ANTI JOIN plays USING (listener_id, played_at_utc)
QUALIFY row_number() OVER (PARTITION BY listener_id, played_at_utc ORDER BY file_path, position) = 1
