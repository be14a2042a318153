SELECT * FROM plays WHERE played_date_utc BETWEEN '2024-01-01' AND '2024-12-31'
