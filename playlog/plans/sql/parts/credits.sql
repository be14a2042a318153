-- Every pair of artists on one polled item, each artist with themselves included.
WITH items AS (
    SELECT DISTINCT item ->> '$.track.artists[*].id' AS ids FROM {{poll_items}}
)
SELECT DISTINCT a.id AS artist_id, b.id AS other_id
FROM items, unnest(ids) a(id), unnest(ids) b(id)
WHERE a.id IS NOT NULL AND b.id IS NOT NULL
