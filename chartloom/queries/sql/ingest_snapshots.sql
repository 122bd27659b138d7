-- The history after the good runs have replaced their slices.
-- uses: stream_ingest_snapshots, good_runs
SELECT * FROM stream_ingest_snapshots
UNION ALL
SELECT country, fetch_date, track_id, track_name, artist_name, album_name, popularity, duration_ms
FROM raw_tracks ANTI JOIN good_runs USING (country, fetch_date)
