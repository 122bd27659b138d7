-- The list of each slice's latest good run.
-- uses: first_hits
SELECT country, fetch_date, track_id, track_name, artist_name, album_name,
       CAST(greatest(95 - arrival_rank, 50) AS INTEGER) AS popularity, duration_ms
FROM first_hits
WHERE status = 'current' AND arrival_rank < 50
