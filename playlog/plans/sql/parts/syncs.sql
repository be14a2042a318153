-- Whether each library sync was denied or is complete.
SELECT listener_id, sync_started_at,
       bool_or(http_status = 403) AS denied,
       count(body) = count(*)
           AND list_sort(list(DISTINCT page_no)) = range(1, count(DISTINCT page_no) + 1)
           AND last((body ->> '$.next') IS NULL ORDER BY page_no) AS complete
FROM {{library_pages}}
GROUP BY ALL
