-- The market means of today's ten best artists.
-- uses: todays_rows
SELECT artist_name, country, round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop
FROM (
    SELECT *
    FROM (SELECT *, avg(popularity) OVER (PARTITION BY artist_name) AS mean FROM todays_rows)
    QUALIFY dense_rank() OVER (ORDER BY mean DESC NULLS FIRST, artist_name) <= 10
)
WHERE artist_name IS NOT NULL
GROUP BY ALL
