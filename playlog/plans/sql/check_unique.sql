SELECT listener_id, played_at_ct, count(*) AS occurrences
FROM {{dim_songs}}
GROUP BY ALL
HAVING count(*) > 1
