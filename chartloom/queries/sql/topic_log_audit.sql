-- Gaps and late messages per partition.
SELECT partition_no, count(*) AS n_messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - n_messages AS n_missing,
       count(*) FILTER (step > 1) AS n_gaps, count(*) FILTER (delay > 0) AS n_late,
       greatest(max(delay), 0) // 1000 AS max_delay_ms
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER log AS step,
           epoch_us(max(sent_at) OVER log) - epoch_us(sent_at) AS delay
    FROM feed_messages
    WINDOW log AS (PARTITION BY partition_no ORDER BY msg_offset)
)
GROUP BY partition_no
