-- Every run with its counts and status.
-- uses: checked_responses
SELECT *,
       CASE WHEN n_missing + n_broken > 0 THEN 'failed'
            WHEN run_at = max(run_at) FILTER (n_missing + n_broken = 0)
                          OVER (PARTITION BY country, CAST(run_at AS DATE)) THEN 'current'
            ELSE 'superseded' END AS status
FROM (
    SELECT country, run_at, count(*) AS n_responses,
           (SELECT count(*) FROM search_terms) - count(term) AS n_missing,
           count(*) FILTER (broken) AS n_broken
    FROM checked_responses LEFT JOIN search_terms USING (query_idx)
    GROUP BY country, run_at
)
