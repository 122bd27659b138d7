-- The five best artists of each six-hour window.
SELECT window_start,
       row_number() OVER (PARTITION BY window_start
                          ORDER BY avg(popularity) DESC, artist_name) AS rank,
       artist_name, count(*) AS n_messages, round(10 * sum(popularity) / count(*)) / 10 AS avg_pop
FROM (
    SELECT *, date_trunc('hour', received_at) - to_hours(unnest(range(6))) AS window_start
    FROM live_feed
    WHERE artist_name IS NOT NULL AND popularity IS NOT NULL
)
GROUP BY window_start, artist_name
QUALIFY rank <= 5
