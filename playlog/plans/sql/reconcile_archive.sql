WITH days AS (
    SELECT listener_id, played_at_utc::DATE AS play_date, count(*) AS archived_records,
           count(DISTINCT played_at_utc) AS archived_plays,
           count(DISTINCT played_at_utc) FILTER (p.source IS NULL) AS missing_in_log,
           count(DISTINCT played_at_utc) FILTER (
               p.source IS NOT NULL AND a.song_name IS DISTINCT FROM p.song_name) AS name_conflicts
    FROM {{read_archive}} a LEFT JOIN plays p USING (listener_id, played_at_utc)
    GROUP BY ALL
), logged AS (
    SELECT listener_id, played_at_utc::DATE AS play_date, count(*) AS n FROM plays GROUP BY ALL
)
SELECT listener_id, play_date, archived_records, archived_plays, missing_in_log,
       coalesce(n, 0) - archived_plays + missing_in_log AS missing_in_archive, name_conflicts
FROM days LEFT JOIN logged USING (listener_id, play_date)
