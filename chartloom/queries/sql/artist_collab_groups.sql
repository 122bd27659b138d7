-- Each artist with the first name that chains of partners reach.
-- uses: credits, partners
WITH RECURSIVE reached(name, origin) AS (
    SELECT DISTINCT name, name
    FROM credits ANTI JOIN (FROM partners WHERE partner < name) USING (name)
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (name) WHERE origin < partner
)
SELECT name AS artist_name, min(origin) AS group_name,
       count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM partners WHERE partners.name = reached.name) AS n_partners
FROM reached
GROUP BY name
