-- All plays with normalised names.
SELECT *,
       nullif(trim(regexp_replace(lower(song_name), ' +', ' ', 'g'), ' '), '') AS title,
       nullif(trim(regexp_replace(lower(artist_name), ' +', ' ', 'g'), ' '), '') AS artist
FROM plays
