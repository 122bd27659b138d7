-- The batch rows that the history's unique key lets in.
-- uses: checked_batch_rows
SELECT row_id, country, fetch_date, track_id, track_name, artist_name, album_name, popularity,
       duration_ms
FROM checked_batch_rows
JOIN load_batches USING (batch_id)
ANTI JOIN raw_tracks USING (track_id, country, fetch_date)
WHERE fits AND length(country) <= 10
QUALIFY track_id IS NULL
     OR row_number() OVER (PARTITION BY track_id, country, fetch_date
                           ORDER BY loaded_at, batch_id, row_id) = 1
