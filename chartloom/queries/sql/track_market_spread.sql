-- Each track's debuts and its widest day.
WITH debuts AS (
    SELECT track_id, country, min(fetch_date) AS debut,
           debut - min(debut) OVER (PARTITION BY track_id) AS lag_days
    FROM raw_tracks
    GROUP BY track_id, country
), peaks AS (
    SELECT track_id, count(DISTINCT country) AS peak_markets, fetch_date AS peak_date
    FROM raw_tracks
    GROUP BY track_id, fetch_date
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY peak_markets DESC, fetch_date) = 1
)
SELECT track_id, min(debut) AS first_date, min(country) FILTER (lag_days = 0) AS first_market,
       count(*) AS n_markets, avg(lag_days) AS mean_lag_days, peak_markets, peak_date
FROM debuts JOIN peaks USING (track_id)
GROUP BY ALL
