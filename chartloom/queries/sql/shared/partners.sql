-- Each pair of artists with a shared credit, both ways.
-- uses: credits
SELECT DISTINCT a.name, b.name AS partner
FROM credits a JOIN credits b USING (country, run_at, query_idx, pos)
WHERE a.name <> b.name
