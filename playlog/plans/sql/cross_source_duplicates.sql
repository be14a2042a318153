WITH named AS {{named_plays}}
SELECT listener_id, i.played_at_utc, n.played_at_utc AS native_played_at_utc,
       (epoch_us(i.played_at_utc) - epoch_us(n.played_at_utc)) / 1e6 AS offset_seconds
FROM named i JOIN named n USING (listener_id, title)
WHERE i.source = 'import' AND n.source = 'native' AND abs(offset_seconds) <= 30
QUALIFY row_number() OVER (
    PARTITION BY listener_id, i.played_at_utc ORDER BY abs(offset_seconds), n.played_at_utc) = 1
