SELECT * FROM {{upsert_plays}}
