-- Lead tracks, guest tracks and markets per credited artist.
-- uses: credits
SELECT name AS artist_name,
       count(DISTINCT track_id) FILTER (place = 1) AS n_lead_tracks,
       count(DISTINCT track_id) FILTER (place > 1) AS n_guest_tracks,
       count(DISTINCT country) AS n_markets
FROM credits
WHERE track_id IS NOT NULL
GROUP BY name
