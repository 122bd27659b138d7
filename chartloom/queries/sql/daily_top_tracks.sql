-- The first ten rows of every slice.
-- uses: stg_tracks
SELECT fetch_date, country, track_name, artist_name, popularity,
       row_number() OVER (PARTITION BY fetch_date, country
                          ORDER BY popularity DESC NULLS FIRST, track_name, artist_name) AS rank
FROM stg_tracks
QUALIFY rank <= 10
