-- The artist mart of the history after the batches.
-- uses: replace_snapshots
SELECT fetch_date, country, trim(artist_name, ' ') AS artist_name,
       count(DISTINCT track_id) AS nb_tracks_in_top50,
       round(10 * sum(popularity) / count(popularity)) / 10 AS avg_popularity
FROM replace_snapshots
WHERE track_id IS NOT NULL
GROUP BY ALL
