-- Every landed library page; body is null unless it is usable.
SELECT *,
       CASE WHEN http_status = 200 AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
            THEN try_cast(payload AS JSON) END AS body
FROM library_responses
