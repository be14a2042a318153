-- Every item of a usable poll; played_at_utc is null unless its time is readable.
SELECT *,
       item ->> '$.track.artists[0].id' AS artist_id,
       CASE WHEN regexp_full_match(item ->> '$.played_at', {{time_pattern}})
            THEN try_cast(item ->> '$.played_at' AS TIMESTAMP) END AS played_at_utc
FROM (
    SELECT listener_id, fetched_at, unnest(items) AS item,
           generate_subscripts(items, 1)::INT - 1 AS position
    FROM {{polls}}
)
