-- The ten best artists of the national markets, with a column pair per market.
-- uses: todays_rows
WITH national AS (
    SELECT *, avg(popularity) OVER (PARTITION BY artist_name) AS mean
    FROM todays_rows
    WHERE country IN ('FR', 'US', 'JP', 'BR', 'GB')
), cells AS (
    SELECT artist_name, country, round(10 * sum(popularity) / count(popularity)) / 10 AS pop
    FROM (
        FROM national QUALIFY dense_rank() OVER (ORDER BY mean DESC NULLS FIRST, artist_name) <= 10
    )
    WHERE artist_name IS NOT NULL
    GROUP BY ALL
)
SELECT artist_name,
       pops['FR'] AS pop_fr, pops['US'] AS pop_us, pops['JP'] AS pop_jp,
       pops['BR'] AS pop_br, pops['GB'] AS pop_gb,
       coalesce(texts['FR'], '') AS text_fr, coalesce(texts['US'], '') AS text_us,
       coalesce(texts['JP'], '') AS text_jp, coalesce(texts['BR'], '') AS text_br,
       coalesce(texts['GB'], '') AS text_gb
FROM (
    SELECT artist_name, map(list(country), list(pop)) AS pops,
           map(list(country), list(CAST(CAST(round_even(pop, 0) AS BIGINT) AS VARCHAR))) AS texts
    FROM cells
    GROUP BY artist_name
)
