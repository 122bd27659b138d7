-- Control totals of the history, the marts and the topic after one run.
-- uses: ingest_snapshots
WITH artists AS (
    SELECT country, fetch_date, trim(artist_name, ' ') AS artist,
           round(10 * sum(popularity) / count(popularity)) AS tenths
    FROM ingest_snapshots
    WHERE track_id IS NOT NULL
    GROUP BY ALL
), artist_totals AS (
    SELECT t.country, t.fetch_date, count(*) AS artists, sum(t.tenths - y.tenths) / 10 AS momentum
    FROM artists t
    LEFT JOIN artists y
      ON y.fetch_date = t.fetch_date - 1 AND y.country = t.country AND y.artist = t.artist
    GROUP BY ALL
), top_totals AS (
    SELECT country, fetch_date, sum(popularity) AS top_scores
    FROM (
        SELECT *
        FROM ingest_snapshots
        WHERE track_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY country, fetch_date
                                   ORDER BY popularity DESC NULLS FIRST) <= 10
    )
    GROUP BY ALL
), slices AS (
    SELECT country, fetch_date, count(*) AS n_rows, sum(popularity) AS scores,
           fetch_date = (SELECT CAST(max(run_at) AS DATE) FROM search_responses) AS is_today
    FROM ingest_snapshots
    GROUP BY country, fetch_date
)
SELECT country, fetch_date, n_rows,
       CAST(coalesce(scores, 0) AS BIGINT) AS score_sum,
       CAST(coalesce(top_scores, 0) AS BIGINT) AS top_score_sum,
       coalesce(artists, 0) AS n_artists,
       if(is_today, coalesce(momentum, 0), 0) AS momentum_sum,
       if(is_today, n_rows, 0) AS n_published
FROM slices
LEFT JOIN top_totals USING (country, fetch_date)
LEFT JOIN artist_totals USING (country, fetch_date)
