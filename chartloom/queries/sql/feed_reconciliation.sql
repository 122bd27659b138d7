-- The feed's track ids against the snapshot's, per day and market.
WITH delivered AS (
    SELECT CAST(received_at AS DATE) AS day, country, track_id, count(*) AS messages
    FROM live_feed
    GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT fetch_date AS day, country, track_id, true AS in_snapshot
    FROM raw_tracks
    WHERE fetch_date IN (SELECT day FROM delivered)
)
SELECT day, country, CAST(coalesce(sum(messages), 0) AS BIGINT) AS n_messages,
       count(track_id) FILTER (messages > 0 AND in_snapshot) AS n_matched,
       count(track_id) FILTER (messages IS NULL) AS n_undelivered,
       count(track_id) FILTER (in_snapshot IS NULL) AS n_feed_only
FROM delivered FULL JOIN snapshots USING (day, country, track_id)
GROUP BY ALL
