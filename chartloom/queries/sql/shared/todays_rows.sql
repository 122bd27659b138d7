-- The raw rows of the latest day.
SELECT * FROM raw_tracks WHERE fetch_date = (SELECT max(fetch_date) FROM raw_tracks)
