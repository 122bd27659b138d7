-- Today's ten songs with the highest sum of their best score per market.
-- uses: stg_tracks, song_identity_groups
WITH best_editions AS (
    SELECT song_id, n_ids, popularity,
           coalesce(track_name, 'Unknown') AS title, coalesce(artist_name, 'Unknown') AS artist
    FROM stg_tracks JOIN song_identity_groups USING (track_id)
    WHERE fetch_date = (SELECT max(fetch_date) FROM raw_tracks) AND popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, country
                               ORDER BY popularity DESC, title, artist) = 1
)
SELECT row_number() OVER (ORDER BY sum(popularity) DESC, song_id) AS rank, song_id,
       first(title ORDER BY popularity DESC, title, artist) AS track_name,
       first(artist ORDER BY popularity DESC, title, artist) AS artist_name,
       n_ids, count(*) AS n_markets, CAST(sum(popularity) AS BIGINT) AS points
FROM best_editions
GROUP BY song_id, n_ids
QUALIFY rank <= 10
