-- Distinct track ids per pair of artist ids credited on one item, artist_a < artist_b.
WITH credits AS (
  SELECT DISTINCT playlist_id, "offset", pos, track_id, unnest(list_transform(artists, lambda a: a.id)) AS artist_id
  FROM current_items
  WHERE track_type = 'track' AND track_id IS NOT NULL
)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(DISTINCT a.track_id) AS n_tracks
FROM credits a
JOIN credits b
  ON a.playlist_id = b.playlist_id AND a."offset" = b."offset" AND a.pos = b.pos
 AND a.artist_id < b.artist_id
GROUP BY 1, 2
