-- One row per track over the history and the batches.
-- uses: checked_batch_rows
SELECT track_id, track_name, artist_name, album_name,
       min(fetch_date) OVER track AS first_seen,
       max(fetch_date) OVER track AS last_seen,
       max(popularity) OVER track AS peak_popularity,
       CASE WHEN min(from_batch) OVER track THEN 'inserted'
            WHEN max(from_batch) OVER track THEN 'updated'
            ELSE 'kept' END AS action
FROM (
    SELECT *, false AS from_batch FROM raw_tracks
    UNION ALL BY NAME
    SELECT *, row_id AS id, true AS from_batch
    FROM checked_batch_rows JOIN load_batches USING (batch_id)
    WHERE fits
)
WHERE track_id IS NOT NULL
WINDOW track AS (PARTITION BY track_id)
QUALIFY row_number() OVER (track ORDER BY fetch_date DESC, from_batch DESC, id DESC) = 1
