-- Each good run's list against that of the one before it on the same day.
-- uses: good_runs, first_hits
WITH pairs AS (
    SELECT country, run_at,
           lag(run_at) OVER (PARTITION BY country, fetch_date ORDER BY run_at) AS prev_run_at
    FROM good_runs
    QUALIFY prev_run_at IS NOT NULL
), places AS (
    SELECT p.country, p.run_at, p.prev_run_at, h.track_id,
           max(h.arrival_rank) FILTER (h.run_at = p.run_at) AS new_place,
           max(h.arrival_rank) FILTER (h.run_at = p.prev_run_at) AS old_place
    FROM pairs p
    LEFT JOIN first_hits h
      ON h.country = p.country AND h.run_at IN (p.run_at, p.prev_run_at)
     AND h.arrival_rank < 50 AND h.track_id IS NOT NULL
    GROUP BY ALL
)
SELECT country, run_at, prev_run_at,
       count(new_place) FILTER (old_place IS NULL) AS n_entered,
       count(old_place) FILTER (new_place IS NULL) AS n_left,
       count(new_place - old_place) AS n_stayed,
       CAST(coalesce(sum(abs(new_place - old_place)), 0) AS BIGINT) AS total_shift
FROM places
GROUP BY ALL
