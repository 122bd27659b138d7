-- The runs that have not failed.
-- uses: validate_search_runs
SELECT country, run_at, CAST(run_at AS DATE) AS fetch_date, status
FROM validate_search_runs
WHERE status <> 'failed'
