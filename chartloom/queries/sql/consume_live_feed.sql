-- The earlier feed followed by every valid message.
-- uses: valid_messages
SELECT partition_no, msg_offset, track_id, track_name, artist_name, country, popularity
FROM valid_messages
UNION ALL
SELECT NULL, NULL, track_id, track_name, artist_name, country, popularity FROM live_feed
