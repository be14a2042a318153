SELECT listener_id,
       (row_number() OVER (PARTITION BY listener_id ORDER BY played_at_utc DESC))::INT AS rank,
       played_at_utc, played_date_utc, song_name, artist_name
FROM {{plays_between}}
QUALIFY rank <= 20
