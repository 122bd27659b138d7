-- Each distinct response with its array of items, which is null if the body has none.
SELECT country, run_at, query_idx,
       CASE WHEN json_type(doc, '$.tracks.items') = 'ARRAY'
            THEN json_extract(doc, '$.tracks.items[*]') END AS items
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM search_responses)
