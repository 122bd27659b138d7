-- Today's eight best albums of each market.
-- uses: todays_rows
SELECT *, rank || '. ' || album_name[:18] || ' · ' || artist_name[:16] AS label
FROM (
    SELECT country,
           row_number() OVER (PARTITION BY country
                              ORDER BY avg(popularity) DESC NULLS FIRST, album_name) AS rank,
           album_name, min(artist_name) AS artist_name,
           round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop,
           count(DISTINCT track_id) AS nb_tracks
    FROM todays_rows
    GROUP BY country, album_name
)
WHERE rank <= 8
