-- Feed rows whose score is more than 6 from the one before.
SELECT id, country, track_id, received_at,
       lag(popularity) OVER (PARTITION BY country, track_id ORDER BY received_at, id)
           AS prev_popularity,
       popularity, CAST(popularity AS BIGINT) - prev_popularity AS change
FROM live_feed
WHERE country IS NOT NULL AND track_id IS NOT NULL AND popularity IS NOT NULL
QUALIFY abs(change) > 6
