-- The eight highest momentums of each market.
-- uses: artist_momentum
SELECT country,
       row_number() OVER (PARTITION BY country
                          ORDER BY momentum_score DESC NULLS FIRST, artist_name) AS rank,
       artist_name, momentum_score, if(momentum_score >= 0, 'up', 'down') AS direction
FROM artist_momentum
QUALIFY rank <= 8
