SELECT *, 'native' AS source FROM {{latest_polled}}
