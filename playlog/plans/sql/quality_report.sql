WITH fact AS {{listening_activity}},
keys(model, key) AS (
    SELECT unnest(['dim_songs', 'fct_listening_activity', 'rpt_recently_listened']),
           [listener_id::TEXT, played_at::TEXT]
    FROM fact
    UNION ALL
    SELECT 'dim_genres', [artist_id] FROM genres
    UNION ALL
    SELECT 'fct_listening_activity_trends',
           [listener_id::TEXT, granularity, period_start_date::TEXT]
    FROM {{listening_trends}}
    UNION ALL
    SELECT 'rpt_most_listened', [listener_id::TEXT, artist_name, song_name, song_link]
    FROM {{most_listened}}
    UNION ALL
    SELECT 'rpt_hour_of_week', [listener_id::TEXT, played_at_day_of_week, played_at_hour::TEXT]
    FROM {{hour_of_week}}
    UNION ALL
    SELECT 'rpt_listening_streaks', [listener_id::TEXT, streak_group::TEXT] FROM {{latest_streak}}
    UNION ALL
    SELECT 'rpt_new_discovers', [listener_id::TEXT, artist_id, current_week::TEXT]
    FROM {{new_discoveries}}
), failing(model, check_name) AS (
    SELECT model, 'key_not_null' FROM keys WHERE list_count(key) < len(key)
    UNION ALL
    SELECT model, 'key_unique' FROM keys WHERE list_count(key) = len(key)
    GROUP BY model, key HAVING count(*) > 1
    UNION ALL
    SELECT unnest(['dim_songs', 'fct_listening_activity']), check_name
    FROM {{quality_violations}} WHERE check_name <> 'key_unique'
), checks AS (
    SELECT model, unnest(['key_not_null'] || others) AS check_name
    FROM (VALUES
        ('dim_songs', ['key_unique', 'song_name_not_null', 'artist_name_not_null']),
        ('dim_genres', ['key_unique']),
        ('fct_listening_activity', ['key_unique', 'song_name_not_null', 'artist_name_not_null',
                                    'duration_not_null', 'duration_positive', 'not_future']),
        ('fct_listening_activity_trends', ['key_unique']),
        ('rpt_hour_of_week', ['key_unique']),
        ('rpt_listening_streaks', ['key_unique']),
        ('rpt_most_listened', ['key_unique']),
        ('rpt_new_discovers', []),
        ('rpt_recently_listened', ['key_unique'])
    ) listed(model, others)
)
SELECT c.model, c.check_name, count(f.model) AS failures, failures = 0 AS passed
FROM checks c LEFT JOIN failing f USING (model, check_name)
GROUP BY c.model, c.check_name
