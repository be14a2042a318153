WITH polled AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY listener_id, played_at_utc) < fetched_at AS seen,
           max(played_at_utc) OVER (
               PARTITION BY listener_id ORDER BY fetched_at
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_earlier
    FROM (SELECT DISTINCT listener_id, fetched_at, played_at_utc FROM {{poll_items}})
    WHERE played_at_utc IS NOT NULL
), usable AS (
    SELECT DISTINCT listener_id, fetched_at, len(items) AS item_count
    FROM {{polls}}
    WHERE body IS NOT NULL
)
SELECT listener_id, fetched_at, item_count,
       count(*) FILTER (seen) AS seen_plays,
       count(*) FILTER (NOT seen) AS new_plays,
       count(*) FILTER (NOT seen AND played_at_utc < newest_earlier) AS late_plays,
       item_count >= 50 AND seen_plays = 0 AS possible_gap
FROM usable LEFT JOIN polled USING (listener_id, fetched_at)
GROUP BY listener_id, fetched_at, item_count
