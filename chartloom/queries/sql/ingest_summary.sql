-- Rows and top score per batch.
SELECT batch_id, country, fetch_date, count(row_id) AS n_tracks,
       coalesce(max(popularity), 0) AS max_popularity
FROM load_batches LEFT JOIN batch_tracks USING (batch_id)
GROUP BY ALL
