-- Today's five best artists.
-- uses: todays_rows
SELECT row_number() OVER (ORDER BY avg(popularity) DESC NULLS FIRST, artist_name) AS rank,
       artist_name, round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop,
       rank || '. ' || artist_name[:22] AS label
FROM todays_rows
GROUP BY artist_name
QUALIFY rank <= 5
