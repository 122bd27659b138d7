-- Today's distinct titles, artists and markets.
-- uses: todays_rows
SELECT (SELECT count(track_name) FROM (SELECT DISTINCT track_name FROM todays_rows)) AS tracks,
       (SELECT count(artist_name) FROM (SELECT DISTINCT artist_name FROM todays_rows)) AS artists,
       (SELECT count(country) FROM (SELECT DISTINCT country FROM todays_rows)) AS countries
