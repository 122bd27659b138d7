-- The history after each slice's last acceptable batch has replaced it.
-- uses: winning_batches
SELECT country, fetch_date, track_id, track_name, artist_name, album_name, popularity, duration_ms,
       fetched_at
FROM raw_tracks ANTI JOIN winning_batches USING (country, fetch_date)
UNION ALL
SELECT country, fetch_date, track_id, track_name, artist_name, album_name, popularity, duration_ms,
       loaded_at
FROM winning_batches JOIN batch_tracks USING (batch_id)
QUALIFY track_id IS NULL OR row_id = min(row_id) OVER (PARTITION BY batch_id, track_id)
