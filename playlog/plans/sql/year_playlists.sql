SELECT * FROM {{playlist_batches}} WHERE year BETWEEN 2005 AND 2018 OR year = 2022
