-- Today's rows of the top-tracks mart, labelled.
-- uses: daily_top_tracks
SELECT country, rank, track_name, artist_name, popularity,
       rank || '. ' || track_name[:20] || ' · ' || artist_name[:16] AS label
FROM daily_top_tracks
WHERE fetch_date = (SELECT max(fetch_date) FROM raw_tracks)
