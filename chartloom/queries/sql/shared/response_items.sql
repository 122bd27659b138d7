-- Each non-null item with its fields, and whether it is sound.
-- uses: response_arrays
SELECT country, run_at, query_idx, CAST(pos AS INTEGER) AS pos, item,
       item ->> '$.id' AS track_id,
       if(json_exists(item, '$.name'), item ->> '$.name', 'Unknown') AS track_name,
       if(json_exists(item, '$.artists[0]'), item ->> '$.artists[0].name', 'Unknown')
           AS artist_name,
       if(json_exists(item, '$.album.name'), item ->> '$.album.name', 'Unknown') AS album_name,
       if(json_exists(item, '$.duration_ms'), TRY_CAST(item ->> '$.duration_ms' AS INTEGER), 0)
           AS duration_ms,
       coalesce(
           json_type(item, '$.id') IN ('NULL', 'VARCHAR')
           AND coalesce(json_type(item, '$.name'), 'NULL') IN ('NULL', 'VARCHAR')
           AND (coalesce(CAST(item -> '$.artists' AS VARCHAR), 'null') IN ('null', '[]')
                OR json_type(item, '$.artists[0].name') IN ('NULL', 'VARCHAR'))
           AND (coalesce(CAST(item -> '$.album' AS VARCHAR), 'null') IN ('null', '{}')
                OR json_type(item, '$.album.name') IN ('NULL', 'VARCHAR'))
           AND (coalesce(json_type(item, '$.duration_ms'), 'NULL') = 'NULL'
                OR json_type(item, '$.duration_ms') LIKE '%BIGINT' AND duration_ms IS NOT NULL)
           AND coalesce(length(track_id), 0) <= 100
           AND greatest(length(track_name), length(artist_name), length(album_name), 0) <= 300,
           false) AS sound
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS pos FROM response_arrays
)
WHERE json_type(item) <> 'NULL'
