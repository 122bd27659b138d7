-- Runs of expected days without rows, per listed market.
WITH expected AS (
    SELECT country, CAST(unnest((
               SELECT generate_series(min(fetch_date), max(fetch_date), INTERVAL 1 DAY)
               FROM raw_tracks
           )) AS DATE) AS fetch_date
    FROM markets
), missing AS (
    SELECT *, fetch_date - CAST(row_number() OVER days AS INTEGER) AS gap
    FROM expected ANTI JOIN raw_tracks USING (country, fetch_date)
    WINDOW days AS (PARTITION BY country ORDER BY fetch_date)
)
SELECT country, min(fetch_date) AS gap_start, max(fetch_date) AS gap_end,
       CAST(count(*) AS INTEGER) AS n_days
FROM missing
GROUP BY country, gap
