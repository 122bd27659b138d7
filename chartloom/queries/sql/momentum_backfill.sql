-- Each day's artist means against those of the calendar day before.
-- uses: artist_daily_stats
SELECT t.fetch_date, t.country, t.artist_name,
       t.avg_popularity AS pop_today, y.avg_popularity AS pop_yesterday,
       round(pop_today - coalesce(pop_yesterday, pop_today), 1) AS momentum_score
FROM artist_daily_stats t
LEFT JOIN artist_daily_stats y
  ON y.fetch_date = t.fetch_date - 1 AND y.country = t.country AND y.artist_name = t.artist_name
