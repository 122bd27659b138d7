-- The fifteen newest feed rows.
SELECT CAST(row_number() OVER (ORDER BY received_at DESC, id DESC) AS INTEGER) AS position,
       received_at, track_name, artist_name, country, popularity,
       least(count(*) OVER (), 15) AS n_messages
FROM live_feed
QUALIFY position <= 15
