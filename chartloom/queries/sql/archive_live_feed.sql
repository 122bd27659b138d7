-- Every feed row with the place it belongs in.
SELECT *,
       if(CAST(received_at AS DATE) < CAST(max(received_at) OVER () AS DATE), 'archive', 'feed')
           AS stored_in
FROM live_feed
