-- The report's rows for the two calls whose table exists.
SELECT call_no, fetch_date, count(*) AS n_rows,
       round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop
FROM raw_tracks
JOIN (VALUES (1, 'FR'), (2, 'FR'' OR ''1''=''1')) calls(call_no, country) USING (country)
GROUP BY ALL
