-- Each id with the first id that chains of shared namings reach.
-- uses: stg_tracks
WITH RECURSIVE namings AS (
    SELECT DISTINCT track_id, track_name, artist_name
    FROM stg_tracks
    WHERE track_name NOT IN ('', 'Unknown') AND artist_name NOT IN ('', 'Unknown')
), links AS (
    SELECT DISTINCT a.track_id, b.track_id AS other
    FROM namings a JOIN namings b USING (track_name, artist_name)
), reached(track_id, origin) AS (
    SELECT DISTINCT track_id, track_id FROM stg_tracks
    UNION
    SELECT other, origin FROM reached JOIN links USING (track_id) WHERE origin < other
)
SELECT track_id, min(origin) AS song_id, count(*) OVER (PARTITION BY min(origin)) AS n_ids
FROM reached
GROUP BY track_id
