WITH incomplete AS (
    SELECT listener_id, fetched_at, count(DISTINCT position) AS n
    FROM {{poll_items}}
    WHERE played_at_utc IS NULL OR (item ->> '$.track.name') IS NULL
       OR (item ->> '$.track.album.artists[0].name') IS NULL
    GROUP BY ALL
)
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (http_status <> 200) AS failed,
       count(*) FILTER (http_status = 200 AND body IS NULL) AS malformed,
       count(body) FILTER (len(items) = 0) AS idle,
       sum(len(items))::BIGINT AS item_count, coalesce(sum(n), 0)::BIGINT AS incomplete_items
FROM (SELECT DISTINCT * FROM {{polls}}) LEFT JOIN incomplete USING (listener_id, fetched_at)
GROUP BY ALL
