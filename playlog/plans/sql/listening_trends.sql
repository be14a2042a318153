SELECT listener_id, 'daily' AS granularity, played_date AS period_start_date,
       minutes AS total_listening_mins, change_in_mins, pct_change
FROM {{day_over_day}}
UNION ALL
SELECT listener_id, 'rolling_7day', played_date,
       rolling_minutes, rolling_change_in_mins, rolling_pct_change
FROM {{rolling_change}}
