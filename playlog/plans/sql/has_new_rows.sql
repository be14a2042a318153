SELECT listener_id, written_at, body <> '' AS has_new_rows
FROM {{csv_files}}
WHERE written_at IS NOT NULL
