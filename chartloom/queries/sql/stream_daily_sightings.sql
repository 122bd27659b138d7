-- Each day, market and track of the feed, once.
SELECT DISTINCT CAST(received_at AS DATE) AS day, country, track_id
FROM live_feed
WHERE country IS NOT NULL AND track_id IS NOT NULL
