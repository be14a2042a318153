SELECT p.listener_id, p.fetched_at, p.artist_id, min(l.fetched_at) AS looked_up_at,
       first(l.artist_genre ORDER BY l.fetched_at) AS artist_genre
FROM {{poll_items}} p
LEFT JOIN {{lookups}} l
    ON l.listener_id = p.listener_id AND l.requested_id = p.artist_id
    AND l.fetched_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 10 MINUTE
WHERE p.artist_id IS NOT NULL
GROUP BY ALL
