-- The decoded messages without an error, with their sending times.
-- uses: decode_feed_messages
SELECT decode_feed_messages.*, sent_at
FROM decode_feed_messages JOIN feed_messages USING (partition_no, msg_offset)
WHERE error IS NULL
