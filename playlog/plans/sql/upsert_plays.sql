WITH batch AS {{conform_plays}}
SELECT * FROM plays ANTI JOIN batch USING (listener_id, played_at_utc)
UNION ALL
SELECT * FROM batch ANTI JOIN plays USING (listener_id, played_at_utc)
UNION ALL
SELECT b.* REPLACE (p.played_date_utc AS played_date_utc, p.source AS source)
FROM batch b JOIN plays p USING (listener_id, played_at_utc)
