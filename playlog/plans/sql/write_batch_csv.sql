SELECT * FROM {{latest_polled}}
