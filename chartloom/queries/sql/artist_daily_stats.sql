-- Tracks and mean score per day, market and artist.
-- uses: stg_tracks
SELECT fetch_date, country, artist_name, count(DISTINCT track_id) AS nb_tracks_in_top50,
       round(10 * sum(popularity) / count(popularity)) / 10 AS avg_popularity
FROM stg_tracks
GROUP BY ALL
