-- Each distinct response and whether it is broken.
-- uses: response_arrays, response_items
SELECT country, run_at, query_idx, bool_or(items IS NULL OR sound IS false) AS broken
FROM response_arrays LEFT JOIN response_items USING (country, run_at, query_idx)
GROUP BY ALL
