-- The named artists' shares of each slice.
-- uses: stg_tracks
SELECT country, fetch_date, count(*) AS n_artists,
       first(artist_name ORDER BY n DESC, artist_name) AS top_artist,
       max(n) / sum(n) AS top_share, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM (
    SELECT country, fetch_date, artist_name, count(*) AS n
    FROM stg_tracks
    WHERE artist_name NOT IN ('', 'Unknown')
    GROUP BY ALL
)
GROUP BY ALL
