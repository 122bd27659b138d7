-- Hits, new hits and kept hits per day and term.
-- uses: search_hits, good_runs, first_hits, checked_responses
SELECT good_runs.fetch_date, query_idx, term,
       count(DISTINCT (country, run_at)) AS n_runs,
       count(pos) AS n_hits,
       count(arrival_rank) AS n_new,
       count(*) FILTER (arrival_rank < 50) AS n_kept
FROM good_runs
JOIN checked_responses USING (country, run_at)
JOIN search_terms USING (query_idx)
LEFT JOIN search_hits USING (country, run_at, query_idx)
LEFT JOIN first_hits USING (country, run_at, query_idx, pos)
GROUP BY ALL
