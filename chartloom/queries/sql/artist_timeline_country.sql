-- The most charted artist's timeline in one market.
-- uses: artist_timeline_global, most_charted_artist
SELECT fetch_date, artist_name, avg_pop
FROM artist_timeline_global JOIN most_charted_artist USING (artist_name)
WHERE country = 'FR'
