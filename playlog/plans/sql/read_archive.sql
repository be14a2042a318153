SELECT * EXCLUDE (written_at, f) REPLACE (NULL::TIMESTAMP AS last_updated_datetime_utc)
FROM {{csv_records}}
WHERE file_path IS NOT NULL
QUALIFY bool_and(
    played_at_utc IS NOT NULL
    AND (f[2] IS NULL OR played_date_utc IS NOT NULL)
    AND (coalesce(f[5], '') = '' OR song_duration_ms IS NOT NULL)
) OVER (PARTITION BY listener_id, file_path)
