-- The terms without a sound response in each slice's last run.
-- uses: checked_responses
SELECT country, run_at, query_idx, term, if(broken, 'broken', 'missing') AS reason
FROM (
    SELECT country, max(run_at) AS run_at, query_idx, term
    FROM (SELECT country, run_at FROM search_responses), search_terms
    GROUP BY country, CAST(run_at AS DATE), query_idx, term
)
LEFT JOIN checked_responses USING (country, run_at, query_idx)
WHERE broken IS NOT false
