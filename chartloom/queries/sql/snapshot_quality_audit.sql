-- Defects per slice.
SELECT country, fetch_date, count(*) AS n_rows,
       count(*) - count(track_id) AS n_null_id,
       count(*) FILTER (coalesce(trim(track_name, ' '), '') IN ('', 'Unknown')
                     OR coalesce(trim(artist_name, ' '), '') IN ('', 'Unknown')) AS n_unnamed,
       count(*) FILTER (trim(track_name, ' ') <> track_name
                     OR trim(artist_name, ' ') <> artist_name) AS n_padded,
       count(*) FILTER (coalesce(popularity, 0) NOT BETWEEN 50 AND 99) AS n_bad_score,
       count(*) FILTER (coalesce(duration_ms, 0) <= 0) AS n_no_duration,
       count(*) FILTER (CAST(fetched_at AS DATE) > fetch_date) AS n_late,
       country IN (SELECT country FROM markets) AS listed
FROM raw_tracks
GROUP BY country, fetch_date
