-- The eight highest momentums, each averaged over the artist's markets.
-- uses: artist_momentum
SELECT row_number() OVER (ORDER BY score DESC NULLS FIRST, artist_name) AS rank,
       artist_name, score AS momentum_score, if(score >= 0, 'up', 'down') AS direction
FROM (
    SELECT artist_name,
           round(sum(round(10 * momentum_score)) / count(momentum_score)) / 10 + 0.0 AS score
    FROM artist_momentum
    GROUP BY artist_name
)
QUALIFY rank <= 8
