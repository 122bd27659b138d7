-- Each named artist of each item of the sound responses.
-- uses: response_items, checked_responses
SELECT country, run_at, query_idx, pos, track_id, place, trim(artist ->> '$.name', ' ') AS name
FROM (
    SELECT *, unnest(artists) AS artist, generate_subscripts(artists, 1) AS place
    FROM (SELECT *, json_extract(item, '$.artists[*]') AS artists FROM response_items)
    JOIN checked_responses USING (country, run_at, query_idx)
    WHERE NOT broken
)
WHERE json_type(artist, '$.name') = 'VARCHAR' AND name <> ''
