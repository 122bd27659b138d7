-- The days on which a track's most common naming changes.
-- uses: stg_tracks
WITH daily AS (
    SELECT track_id, fetch_date, track_name, artist_name
    FROM stg_tracks
    WHERE track_name NOT IN ('', 'Unknown') AND artist_name NOT IN ('', 'Unknown')
    GROUP BY track_id, fetch_date, track_name, artist_name
    QUALIFY row_number() OVER (PARTITION BY track_id, fetch_date
                               ORDER BY count(*) DESC, track_name, artist_name) = 1
), changes AS (
    SELECT *
    FROM daily
    QUALIFY [track_name, artist_name] IS DISTINCT FROM
            lag([track_name, artist_name]) OVER (PARTITION BY track_id ORDER BY fetch_date)
)
SELECT track_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, track_name, artist_name,
       fetch_date AS valid_from, lead(fetch_date) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY track_id ORDER BY fetch_date)
