-- Each batch row and whether its own text fits.
SELECT *,
       coalesce(length(track_id), 0) <= 100
       AND greatest(length(track_name), length(artist_name), length(album_name), 0) <= 300 AS fits
FROM batch_tracks
