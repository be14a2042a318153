SELECT listener_id, artist_id, count(*) AS times_artist_listened FROM {{counted}} GROUP BY ALL
