-- The Kaplan-Meier curve of each market's streaks.
-- uses: stg_tracks, chart_streaks
WITH stays AS (
    SELECT country, n_days,
           EXISTS (FROM stg_tracks WHERE country = s.country AND fetch_date = end_date + 1) AS ended
    FROM chart_streaks s
    WHERE EXISTS (FROM stg_tracks WHERE country = s.country AND fetch_date = start_date - 1)
), lengths AS (
    SELECT l.country, l.n_days, count(*) AS n_at_risk,
           count(*) FILTER (ended AND stays.n_days = l.n_days) AS n_exited
    FROM (SELECT DISTINCT country, n_days FROM stays) l
    JOIN stays ON stays.country = l.country AND stays.n_days >= l.n_days
    GROUP BY ALL
)
SELECT *, product(1 - n_exited / n_at_risk) OVER (PARTITION BY country ORDER BY n_days) AS survival
FROM lengths
