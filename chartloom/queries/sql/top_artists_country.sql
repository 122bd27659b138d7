-- Today's five best artists of each market.
-- uses: todays_rows
SELECT country,
       row_number() OVER (PARTITION BY country
                          ORDER BY avg(popularity) DESC NULLS FIRST, artist_name) AS rank,
       artist_name, round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop,
       rank || '. ' || artist_name[:22] AS label
FROM todays_rows
GROUP BY country, artist_name
QUALIFY rank <= 5
