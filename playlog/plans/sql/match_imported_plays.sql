WITH named AS {{named_plays}},
catalogue AS (
    SELECT track_id, title, artist, count(*) AS plays
    FROM named
    WHERE track_id IS NOT NULL
    GROUP BY ALL
), candidates AS (
    -- The distance function counts bytes, so each pair is first respelt in single-byte letters.
    SELECT p.listener_id, p.played_at_utc, c.track_id, c.plays,
           array_to_string(list_sort(list_distinct(string_split(p.title || c.title, ''))), '')
               AS letters,
           array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS plain,
           levenshtein(translate(p.title, letters, plain), translate(c.title, letters, plain))::INT
               AS edits
    FROM named p JOIN catalogue c USING (artist)
    WHERE p.source = 'import' AND p.track_id IS NULL
      AND abs(length(p.title) - length(c.title)) <= 2
)
SELECT listener_id, played_at_utc, c.track_id AS matched_track_id, edits
FROM plays p LEFT JOIN (FROM candidates WHERE edits <= 2) c USING (listener_id, played_at_utc)
WHERE p.source = 'import' AND p.track_id IS NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at_utc ORDER BY edits, c.plays DESC, c.track_id) = 1
