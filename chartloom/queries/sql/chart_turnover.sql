-- Each slice's ids against those of the day before.
-- uses: stg_tracks
WITH charts AS (
    SELECT country, fetch_date, list(DISTINCT track_id) AS ids FROM stg_tracks GROUP BY ALL
)
SELECT country, fetch_date,
       size - n_stayed AS n_entered, size_before - n_stayed AS n_left, n_stayed,
       n_entered / size AS turnover
FROM (
    SELECT t.country, t.fetch_date, len(t.ids) AS size, len(y.ids) AS size_before,
           len(list_intersect(t.ids, y.ids)) AS n_stayed
    FROM charts t JOIN charts y ON y.country = t.country AND y.fetch_date = t.fetch_date - 1
)
