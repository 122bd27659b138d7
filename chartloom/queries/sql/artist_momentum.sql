-- The momentum of the latest day.
-- uses: momentum_backfill
SELECT * EXCLUDE (fetch_date)
FROM momentum_backfill
WHERE fetch_date = (SELECT max(fetch_date) FROM raw_tracks)
