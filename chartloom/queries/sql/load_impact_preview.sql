-- Each replaced slice before against after.
-- uses: winning_batches, replace_snapshots
WITH before AS (
    SELECT country, fetch_date, track_id, max([popularity]) AS old FROM raw_tracks GROUP BY ALL
), after AS (
    SELECT country, fetch_date, track_id, [popularity] AS new FROM replace_snapshots
)
SELECT batch_id, country, fetch_date,
       count(track_id) FILTER (old IS NULL) AS n_added,
       count(track_id) FILTER (new IS NULL) AS n_removed,
       count(track_id) FILTER (old <> new) AS n_rescored,
       count(track_id) FILTER (old = new) AS n_unchanged
FROM winning_batches
LEFT JOIN (FROM before FULL JOIN after USING (country, fetch_date, track_id))
    USING (country, fetch_date)
GROUP BY ALL
