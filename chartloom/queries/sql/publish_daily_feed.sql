-- Today's raw rows, once for each of two publishes.
-- uses: todays_rows
SELECT track_id, track_name, artist_name, country, popularity, 5 AS n_keys
FROM (FROM todays_rows UNION ALL FROM todays_rows)
