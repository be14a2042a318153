SELECT listener_id, year, (position - 1) // 100 + 1 AS batch_no, year::TEXT AS playlist_name,
       'Every unique song played in ' || year || ', generated from listening history.'
           AS description,
       list('music:track:' || track_id ORDER BY position) AS uris, count(*)::INT AS track_count
FROM {{year_tracks}}
GROUP BY ALL
