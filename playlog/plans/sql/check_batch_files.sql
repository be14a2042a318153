SELECT listener_id, written_at,
       CASE WHEN body = '' THEN 'empty'
            WHEN NOT well_formed THEN 'malformed'
            WHEN count(f[1]) > count(played_at_utc)
                OR count(f[2]) > count(played_date_utc)
                OR count(f[5]) > count(song_duration_ms) FILTER (NOT contains(f[5], '.'))
                OR count(f[12]) > count(last_updated_datetime_utc) THEN 'bad_value'
            WHEN count(played_at_utc) < count(*) THEN 'null_key'
            WHEN count(DISTINCT played_at_utc) < count(*) THEN 'repeated_key'
            ELSE 'ok' END AS status,
       CASE WHEN well_formed THEN count(position) END AS record_count
FROM {{csv_files}} LEFT JOIN {{csv_records}} USING (listener_id, written_at)
WHERE written_at IS NOT NULL
GROUP BY listener_id, written_at, body, well_formed
