-- Today's mean score per market, with its name.
-- uses: todays_rows
SELECT country, country_name, round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop
FROM todays_rows LEFT JOIN markets USING (country)
GROUP BY ALL
