-- The rows of all three marts, each with its place in its mart's display order.
-- uses: build_marts
SELECT mart,
       row_number() OVER (
           PARTITION BY mart
           ORDER BY fetch_date DESC, if(mart = 'top_tracks', 0, score) DESC NULLS FIRST,
                    country, rank, artist_name NULLS LAST) AS position,
       * EXCLUDE (mart)
FROM build_marts
