WITH marked AS (
    SELECT listener_id, date_trunc('month', p.played_date_utc)::DATE AS raw_month,
           date_trunc('month', c.played_date)::DATE AS local_month
    FROM plays p LEFT JOIN {{counted}} c USING (listener_id, played_at_utc)
), months AS (
    SELECT listener_id, raw_month AS month_start FROM marked
    UNION
    SELECT listener_id, local_month FROM marked
)
SELECT listener_id, month_start,
       count(*) FILTER (raw_month = month_start) AS raw_plays,
       count(*) FILTER (raw_month = month_start AND local_month IS NULL) AS excluded,
       count(*) FILTER (raw_month = month_start AND local_month <> raw_month) AS moved_out,
       count(*) FILTER (local_month = month_start AND raw_month IS DISTINCT FROM local_month)
           AS moved_in,
       count(*) FILTER (local_month = month_start) AS fact_plays
FROM months JOIN marked USING (listener_id)
WHERE month_start IS NOT NULL
GROUP BY ALL
