SELECT artist_id, count(DISTINCT listener_id) AS listeners, min(fetched_at) AS first_seen_at
FROM {{poll_items}}
WHERE artist_id IS NOT NULL
GROUP BY ALL
