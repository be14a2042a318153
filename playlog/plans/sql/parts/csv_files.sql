-- Batch and archive files: the text after the header, and whether it is all 12-field records.
WITH files AS (
    SELECT * FROM batch_files
    UNION ALL BY NAME
    SELECT * FROM archive_files WHERE ends_with(file_path, '.csv')
)
SELECT * EXCLUDE (content),
       regexp_replace(content, '^[^\n]*\n?', '') AS rest,
       CASE WHEN rest = '' OR ends_with(rest, chr(10)) THEN rest ELSE rest || chr(10) END AS body,
       regexp_full_match(
           body, '((("([^"]|"")*"|[^",\n]*),){11}("([^"]|"")*"|[^",\n]*)\r?\n)*') AS well_formed
FROM files
