-- The rows that pass each of three sets of filters.
-- uses: todays_rows, most_charted_artist
SELECT 1 AS call_no, * FROM todays_rows
UNION ALL
SELECT 2, * FROM todays_rows WHERE country = 'FR'
UNION ALL
SELECT 3, * FROM raw_tracks WHERE country = 'FR' AND artist_name = (FROM most_charted_artist)
