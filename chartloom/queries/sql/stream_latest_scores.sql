-- The newest valid message of each market and track.
-- uses: valid_messages
SELECT country, track_id, track_name, artist_name, popularity, sent_at,
       count(*) OVER pair AS n_messages
FROM valid_messages
WHERE country IS NOT NULL AND track_id IS NOT NULL
WINDOW pair AS (PARTITION BY country, track_id)
QUALIFY row_number() OVER (pair ORDER BY sent_at DESC, msg_offset DESC, partition_no) = 1
