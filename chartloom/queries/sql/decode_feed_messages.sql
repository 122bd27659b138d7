-- Every message with its values or the reason why it has none.
WITH texts AS (
    SELECT partition_no, msg_offset, try(decode(payload)) AS text FROM feed_messages
), fields AS (
    SELECT partition_no, msg_offset, json_type(doc) AS shape,
           json_type(doc, ['$.track_id', '$.track_name', '$.artist_name', '$.country'])
               AS text_types,
           json_type(doc, '$.popularity') AS score_type,
           doc ->> '$.track_id' AS track_id, doc ->> '$.track_name' AS track_name,
           doc ->> '$.artist_name' AS artist_name, doc ->> '$.country' AS country,
           TRY_CAST(doc ->> '$.popularity' AS INTEGER) AS popularity
    FROM (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts)
), checked AS (
    SELECT *,
           CASE WHEN shape IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN list_count(text_types) < 4 OR score_type IS NULL THEN 'missing_key'
                WHEN NOT list_has_all(['NULL', 'VARCHAR'], text_types)
                  OR score_type <> 'NULL' AND (score_type NOT LIKE '%BIGINT' OR popularity IS NULL)
                     THEN 'wrong_type'
                WHEN length(track_id) > 100 OR length(country) > 10
                  OR length(track_name) > 300 OR length(artist_name) > 300 THEN 'too_long'
           END AS error
    FROM fields
)
SELECT partition_no, msg_offset,
       if(error IS NULL, track_id, NULL) AS track_id,
       if(error IS NULL, track_name, NULL) AS track_name,
       if(error IS NULL, artist_name, NULL) AS artist_name,
       if(error IS NULL, country, NULL) AS country,
       if(error IS NULL, popularity, NULL) AS popularity,
       error
FROM checked
