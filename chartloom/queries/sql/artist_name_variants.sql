-- Spellings that share a folded form.
SELECT artist_name,
       first(artist_name) OVER (PARTITION BY folded ORDER BY n_rows DESC, artist_name)
           AS usual_name,
       n_rows, count(*) OVER (PARTITION BY folded) AS n_spellings
FROM (
    SELECT artist_name, count(*) AS n_rows,
           trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ')
               AS folded
    FROM raw_tracks
    GROUP BY artist_name
)
WHERE folded <> ''
QUALIFY n_spellings > 1
