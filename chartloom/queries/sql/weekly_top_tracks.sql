-- The ten tracks with the most points per week, in each market and overall.
SELECT week_start, country,
       row_number() OVER (PARTITION BY week_start, country ORDER BY points DESC, track_id) AS rank,
       track_id, points, n_days
FROM (
    SELECT CAST(date_trunc('week', fetch_date) AS DATE) AS week_start, country, track_id,
           CAST(sum(popularity) AS BIGINT) AS points,
           CAST(count(DISTINCT fetch_date) AS INTEGER) AS n_days
    FROM (FROM raw_tracks UNION ALL SELECT * REPLACE (NULL AS country) FROM raw_tracks)
    WHERE track_id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 10
