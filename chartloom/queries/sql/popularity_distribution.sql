-- A box plot of today's scores per listed market.
-- uses: todays_rows
SELECT country, count(popularity) AS n, min(popularity) AS min_pop, q1, median, q3,
       max(popularity) AS max_pop, avg(popularity) AS mean_pop,
       min(popularity) FILTER (inside) AS whisker_lo, max(popularity) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT country, popularity,
           quantile_cont(popularity, 0.25) OVER market AS q1,
           quantile_cont(popularity, 0.5) OVER market AS median,
           quantile_cont(popularity, 0.75) OVER market AS q3,
           popularity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM markets LEFT JOIN todays_rows USING (country)
    WINDOW market AS (PARTITION BY country)
)
GROUP BY ALL
