WITH versions AS (
    SELECT * FROM plays
    UNION ALL BY NAME
    SELECT r.* EXCLUDE (file_path, position, f), 'native' AS source
    FROM {{csv_records}} r JOIN {{check_batch_files}} USING (listener_id, written_at)
    WHERE status = 'ok'
)
SELECT * EXCLUDE (written_at) REPLACE (
           first_value(played_date_utc) OVER loads AS played_date_utc,
           first_value(source) OVER loads AS source)
FROM versions
WINDOW loads AS (PARTITION BY listener_id, played_at_utc ORDER BY written_at NULLS FIRST)
QUALIFY lead(written_at) OVER loads IS NULL
