-- The bars of the four ranked panels in every view.
-- uses: top_artists_global, top_artists_country, top_tracks_global, top_tracks_country
-- uses: top_momentum_global, top_momentum_country, top_albums_global, top_albums_country
SELECT 'artists' AS panel, country, rank, label, avg_pop AS score
FROM (FROM top_artists_country UNION ALL BY NAME FROM top_artists_global)
UNION ALL
SELECT 'tracks', country, rank, label, popularity
FROM (FROM top_tracks_country UNION ALL BY NAME FROM top_tracks_global)
UNION ALL
SELECT 'momentum', country, rank, artist_name, momentum_score
FROM (FROM top_momentum_country UNION ALL BY NAME FROM top_momentum_global)
UNION ALL
SELECT 'albums', country, rank, label, avg_pop
FROM (FROM top_albums_country UNION ALL BY NAME FROM top_albums_global)
