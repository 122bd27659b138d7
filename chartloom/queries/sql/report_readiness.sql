-- Whether each view has a momentum and a timeline to show.
-- uses: top_momentum_global, top_momentum_country, artist_timeline_global
WITH points AS (
    FROM artist_timeline_global WHERE artist_name = (SELECT min(artist_name) FROM raw_tracks)
)
SELECT country,
       country IN (SELECT country FROM top_momentum_country WHERE momentum_score <> 0)
           AS has_momentum,
       country IN (SELECT country FROM points GROUP BY country HAVING count(*) > 1) AS has_timeline
FROM (SELECT DISTINCT country FROM raw_tracks)
UNION ALL
SELECT NULL, EXISTS (FROM top_momentum_global WHERE momentum_score <> 0),
       (SELECT count(*) > 1 FROM points)
