-- Each artist's feed mean against the snapshot of the day before.
-- uses: artist_daily_stats
SELECT *, round(pop_live - coalesce(pop_yesterday, pop_live), 1) AS momentum_score
FROM (
    SELECT CAST(received_at AS DATE) AS day, country, trim(artist_name, ' ') AS artist_name,
           round(10 * sum(popularity) / count(popularity)) / 10 AS pop_live
    FROM live_feed
    WHERE track_id IS NOT NULL AND country IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT fetch_date + 1 AS day, country, artist_name, avg_popularity AS pop_yesterday
    FROM artist_daily_stats
) USING (day, country, artist_name)
