-- The items of the sound responses.
-- uses: response_items, checked_responses
SELECT country, run_at, query_idx, pos, track_id, track_name, artist_name, album_name, duration_ms
FROM response_items JOIN checked_responses USING (country, run_at, query_idx)
WHERE NOT broken
