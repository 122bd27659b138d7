-- PageRank after twenty iterations.
-- uses: partners
WITH RECURSIVE degrees AS (
    SELECT name, count(*) AS n_partners, count(*) OVER () AS n FROM partners GROUP BY name
), ranks(iteration, name, centrality) AS (
    SELECT 0, name, CAST(1 AS DOUBLE) / n FROM degrees
    UNION ALL
    SELECT iteration + 1, partner, CAST(0.15 AS DOUBLE) / n + 0.85 * sum(centrality / n_partners)
    FROM ranks JOIN degrees USING (name) JOIN partners USING (name)
    WHERE iteration < 20
    GROUP BY iteration, partner, n
)
SELECT name AS artist_name, n_partners, centrality
FROM ranks JOIN degrees USING (name)
WHERE iteration = 20
