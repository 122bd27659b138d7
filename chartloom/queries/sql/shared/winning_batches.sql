-- The last acceptable batch of each slice.
-- uses: checked_batch_rows
SELECT *
FROM load_batches
WHERE length(country) <= 10
  AND batch_id NOT IN (SELECT batch_id FROM checked_batch_rows WHERE NOT fits)
QUALIFY row_number() OVER (PARTITION BY country, fetch_date
                           ORDER BY loaded_at DESC, batch_id DESC) = 1
