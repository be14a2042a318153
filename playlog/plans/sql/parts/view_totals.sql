-- Each listener's number of rows and total in each reporting view.
SELECT view_name, listener_id, count(*) AS row_count, sum(measure)::DOUBLE AS total
FROM (
    SELECT 'rpt_hour_of_week', listener_id, song_duration_mins FROM {{hour_of_week}}
    UNION ALL
    SELECT 'rpt_listening_streaks', listener_id, streak_length FROM {{latest_streak}}
    UNION ALL
    SELECT 'rpt_most_listened', listener_id, times_song_listened FROM {{most_listened}}
    UNION ALL
    SELECT 'rpt_new_discovers', listener_id, times_listened FROM {{new_discoveries}}
    UNION ALL
    SELECT 'rpt_recently_listened', listener_id, song_duration_mins FROM {{recently_listened}}
) measures(view_name, listener_id, measure)
GROUP BY ALL
