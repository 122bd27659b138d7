-- The first hit of each id in each good run, numbered in order of arrival.
-- uses: search_hits, good_runs
SELECT *,
       row_number() OVER (PARTITION BY country, run_at ORDER BY query_idx, pos) - 1 AS arrival_rank
FROM (
    SELECT *
    FROM search_hits JOIN good_runs USING (country, run_at)
    QUALIFY row_number() OVER (PARTITION BY country, run_at, track_id ORDER BY query_idx, pos) = 1
)
