-- Each market's rows, split wherever more than a minute passes.
WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY country ORDER BY received_at)
                            + INTERVAL 60 SECOND AS after_pause
    FROM live_feed
), numbered AS (
    SELECT *,
           count(*) FILTER (after_pause) OVER (PARTITION BY country ORDER BY received_at) AS burst
    FROM marked
)
SELECT country, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS n_messages, count(DISTINCT track_id) AS n_tracks
FROM numbered
GROUP BY country, burst
