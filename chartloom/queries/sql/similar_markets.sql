-- Every pair of markets, compared track by track.
-- uses: todays_rows
WITH charts AS (
    SELECT *, count(*) OVER (PARTITION BY country) AS size
    FROM (SELECT DISTINCT country, track_id FROM todays_rows WHERE track_id IS NOT NULL)
)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS n_shared,
       a.size + b.size - n_shared AS n_either, n_shared / n_either AS similarity
FROM charts a JOIN charts b ON a.track_id = b.track_id AND a.country < b.country
GROUP BY a.country, b.country, a.size, b.size
HAVING similarity >= 0.5
