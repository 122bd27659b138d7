-- Each named artist's mean per day and market.
SELECT artist_name, fetch_date, country,
       round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop
FROM raw_tracks
WHERE artist_name IS NOT NULL
GROUP BY ALL
