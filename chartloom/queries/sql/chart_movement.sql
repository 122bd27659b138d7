-- Each top-ten row against its rank on the day before.
-- uses: stg_tracks
WITH ranked AS (
    SELECT fetch_date, country,
           row_number() OVER (
               PARTITION BY fetch_date, country
               ORDER BY popularity DESC NULLS FIRST, track_name, artist_name, track_id) AS rank,
           track_id, min(fetch_date) OVER (PARTITION BY country, track_id) AS debut
    FROM stg_tracks
), day_before AS (
    SELECT fetch_date + 1 AS fetch_date, country, track_id, min(rank) AS prev_rank
    FROM ranked
    GROUP BY ALL
)
SELECT fetch_date, country, rank, track_id, prev_rank,
       CASE sign(rank - prev_rank) WHEN -1 THEN 'up' WHEN 1 THEN 'down' WHEN 0 THEN 'same'
            ELSE if(debut < fetch_date, 'back', 'new') END AS movement
FROM ranked LEFT JOIN day_before USING (fetch_date, country, track_id)
WHERE rank <= 10
