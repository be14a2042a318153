SELECT * FROM (VALUES
    ('stg_songs', 'staging', 'table', (SELECT count(*) FROM {{stg_songs}})),
    ('stg_genres', 'staging', 'table', (SELECT count(*) FROM {{stg_genres}})),
    ('stg_saved_tracks', 'staging', 'table', (SELECT count(*) FROM {{stg_saved_tracks}})),
    ('dim_songs', 'analytical', 'table', (SELECT count(*) FROM {{dim_songs}})),
    ('dim_genres', 'analytical', 'table', (SELECT count(*) FROM {{dim_genres}})),
    ('fct_listening_activity', 'analytical', 'table',
        (SELECT count(*) FROM {{listening_activity}})),
    ('fct_listening_activity_trends', 'analytical', 'table',
        (SELECT count(*) FROM {{listening_trends}})),
    ('rpt_hour_of_week', 'reporting', 'view', (SELECT count(*) FROM {{hour_of_week}})),
    ('rpt_listening_streaks', 'reporting', 'view', (SELECT count(*) FROM {{latest_streak}})),
    ('rpt_most_listened', 'reporting', 'view', (SELECT count(*) FROM {{most_listened}})),
    ('rpt_new_discovers', 'reporting', 'view', (SELECT count(*) FROM {{new_discoveries}})),
    ('rpt_recently_listened', 'reporting', 'view', (SELECT count(*) FROM {{recently_listened}}))
) models(model, layer, kind, row_count)
