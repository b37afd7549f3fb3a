-- (track, primary artist) pairs of usable entries that the catalog never lists together.
WITH e AS (
  SELECT playlist_id, track_id, first_id AS artist_id
  FROM current_items
  WHERE reason IS NULL AND track_id IS NOT NULL AND first_id IS NOT NULL
)
SELECT track_id, artist_id, count(DISTINCT playlist_id) AS n_playlists, count(*) AS n_entries
FROM e
WHERE NOT EXISTS (
  SELECT 1 FROM track_catalog c WHERE c.artist_id = e.artist_id AND c.track_id = e.track_id
)
GROUP BY 1, 2
