-- The history without null ids, with trimmed names and minutes.
SELECT track_id, trim(track_name, ' ') AS track_name, trim(artist_name, ' ') AS artist_name,
       country, popularity, round(duration_ms / 600) / 100 + 0.0 AS duration_min, fetch_date
FROM raw_tracks
WHERE track_id IS NOT NULL
