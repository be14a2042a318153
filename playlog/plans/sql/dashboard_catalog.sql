SELECT 1 AS build, * FROM (
    WITH excluded_plays AS (SELECT listener_id, played_at_utc FROM plays WHERE false)
    SELECT * FROM {{view_totals}}
)
UNION ALL
SELECT 2, * FROM {{view_totals}}
