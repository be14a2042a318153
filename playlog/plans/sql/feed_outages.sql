WITH marked AS (
    SELECT *, count(*) FILTER (NOT failed) OVER timeline AS successes,
           lead(moment) OVER timeline AS next_moment
    FROM {{responses}}
    WINDOW timeline AS (PARTITION BY listener_id, feed ORDER BY moment, page_no)
)
SELECT listener_id, feed,
       (row_number() OVER (PARTITION BY listener_id, feed ORDER BY successes))::INT AS outage_no,
       min(moment) AS started_at,
       count(*) AS failures,
       last(http_status ORDER BY moment, page_no) AS last_status,
       last(left(payload, 200) ORDER BY moment, page_no) AS excerpt,
       last(next_moment ORDER BY moment, page_no) AS recovered_at,
       recovered_at IS NULL AND last_status IN (401, 403) AS needs_reauth
FROM marked
WHERE failed
GROUP BY listener_id, feed, successes
