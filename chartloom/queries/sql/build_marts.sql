-- The rows of all three marts in one shape.
-- uses: daily_top_tracks, artist_daily_stats, artist_momentum
SELECT 'top_tracks' AS mart, fetch_date, country, artist_name, rank, track_name,
       CAST(NULL AS BIGINT) AS n_tracks, CAST(popularity AS DOUBLE) AS score
FROM daily_top_tracks
UNION ALL
SELECT 'top_artists', fetch_date, country, artist_name, NULL, NULL,
       nb_tracks_in_top50, avg_popularity
FROM artist_daily_stats
UNION ALL
SELECT 'artist_momentum', NULL, country, artist_name, NULL, NULL, NULL, momentum_score
FROM artist_momentum
