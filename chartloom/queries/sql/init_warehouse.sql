-- The rows of both base tables per day.
SELECT table_name, day, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'raw_tracks' AS table_name, fetch_date AS day, id FROM raw_tracks
    UNION ALL
    SELECT 'live_feed', CAST(received_at AS DATE), id FROM live_feed
)
GROUP BY ALL
