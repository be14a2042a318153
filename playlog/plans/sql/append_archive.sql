SELECT * REPLACE (NULL::TIMESTAMP AS last_updated_datetime_utc),
       played_at_utc::DATE AS archive_date
FROM {{latest_polled}}
