-- The markets' top tens merged by title and artist.
-- uses: top_tracks_country
SELECT row_number() OVER (ORDER BY best DESC NULLS FIRST, track_name, artist_name) AS rank,
       track_name, artist_name, best AS popularity,
       rank || '. ' || track_name[:20] || ' · ' || artist_name[:16] AS label
FROM (SELECT track_name, artist_name, max(popularity) AS best FROM top_tracks_country GROUP BY ALL)
QUALIFY rank <= 10
