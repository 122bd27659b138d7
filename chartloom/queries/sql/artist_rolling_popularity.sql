-- Each artist's trailing week against the week before it.
-- uses: stg_tracks
SELECT country, artist_name, fetch_date, count(this_week) AS n_scores,
       round(10 * sum(this_week) / count(this_week)) / 10 AS pop_week,
       round(10 * sum(last_week) / count(last_week)) / 10 AS pop_prev_week,
       round(pop_week - coalesce(pop_prev_week, pop_week), 1) AS weekly_momentum
FROM (
    SELECT d.*, if(d.fetch_date - s.fetch_date < 7, popularity, NULL) AS this_week,
           if(d.fetch_date - s.fetch_date >= 7, popularity, NULL) AS last_week
    FROM (SELECT DISTINCT country, artist_name, fetch_date FROM stg_tracks) d
    JOIN stg_tracks s
      ON s.country = d.country AND s.artist_name = d.artist_name
     AND d.fetch_date - s.fetch_date BETWEEN 0 AND 13
)
GROUP BY country, artist_name, fetch_date
