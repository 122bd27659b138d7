-- Every artist name, numbered.
SELECT row_number() OVER (ORDER BY artist_name) AS position, artist_name
FROM raw_tracks
GROUP BY artist_name
