SELECT * FROM {{merge_genres}}
