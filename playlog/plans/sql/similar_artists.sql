WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS audience
    FROM (SELECT DISTINCT listener_id, artist_id FROM {{counted}})
), pairs AS (
    SELECT a.artist_id, b.artist_id AS similar_artist_id, count(*) AS shared_listeners,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM heard a JOIN heard b USING (listener_id)
    WHERE a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.audience, b.audience
    HAVING count(*) >= 3
)
SELECT artist_id,
       (row_number() OVER (
           PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id))::INT AS rank,
       similar_artist_id, shared_listeners, similarity
FROM pairs
QUALIFY rank <= 10
