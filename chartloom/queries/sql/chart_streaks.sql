-- Runs of consecutive days per market and track.
-- uses: stg_tracks
SELECT country, track_id, min(fetch_date) AS start_date, max(fetch_date) AS end_date,
       CAST(count(DISTINCT fetch_date) AS INTEGER) AS n_days, max(popularity) AS peak_popularity,
       first(fetch_date ORDER BY popularity DESC, fetch_date) FILTER (popularity IS NOT NULL)
           AS peak_date,
       end_date = (SELECT max(fetch_date) FROM raw_tracks) AS ongoing
FROM (
    SELECT *, fetch_date - CAST(dense_rank() OVER days AS INTEGER) AS streak
    FROM stg_tracks
    WINDOW days AS (PARTITION BY country, track_id ORDER BY fetch_date)
)
GROUP BY country, track_id, streak
