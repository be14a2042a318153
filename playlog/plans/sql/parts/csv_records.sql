-- The records of well-formed files: the raw fields as f, and the values that can be read.
WITH fields AS (
    SELECT listener_id, written_at, file_path,
           [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END
            FOR x IN regexp_extract_all(body, '("(?:[^"]|"")*"|[^",\n]*?)(?:,|\r?\n)', 1)] AS cells
    FROM {{csv_files}}
    WHERE well_formed
), records AS (
    SELECT * EXCLUDE (cells), cells[12 * position + 1 : 12 * position + 12] AS f
    FROM (SELECT *, unnest(range(len(cells) // 12))::INT AS position FROM fields)
)
SELECT listener_id,
       CASE WHEN regexp_full_match(f[1], {{time_pattern}})
            THEN try_cast(f[1] AS TIMESTAMP) END AS played_at_utc,
       CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d')
            THEN try_cast(f[2] AS DATE) END AS played_date_utc,
       f[3] AS song_name,
       f[4] AS artist_name,
       CASE WHEN regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(round(try_cast(f[5] AS DECIMAL(38, 18))) AS INT) END AS song_duration_ms,
       f[6] AS song_link, f[7] AS album_art_link, f[8] AS album_name, f[9] AS album_id,
       f[10] AS artist_id, f[11] AS track_id,
       CASE WHEN regexp_full_match(f[12], {{time_pattern}})
            THEN try_cast(f[12] AS TIMESTAMP) END AS last_updated_datetime_utc,
       written_at, file_path, position, f
FROM records
