-- Valid messages per hour and market.
-- uses: valid_messages
SELECT date_trunc('hour', sent_at) AS hour_start, country, count(*) AS n_messages,
       max(popularity) AS max_pop, round(10 * sum(popularity) / count(popularity)) / 10 AS avg_pop
FROM valid_messages
GROUP BY ALL
