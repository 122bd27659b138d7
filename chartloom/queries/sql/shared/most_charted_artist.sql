-- The named artist with the most rows.
SELECT artist_name
FROM raw_tracks
WHERE artist_name IS NOT NULL
GROUP BY artist_name
ORDER BY count(*) DESC, artist_name
LIMIT 1
