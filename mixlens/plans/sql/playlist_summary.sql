-- One row per playlist: its current snapshot's name, items, usable and rejected items,
-- distinct primary artists and distinct track ids.
WITH heads AS (
  SELECT id AS playlist_id,
         arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
         arg_max(name, (fetched_at, snapshot_id)) AS name
  FROM playlist_docs GROUP BY id
)
SELECT h.playlist_id, h.snapshot_id, h.name,
       count(ci.playlist_id) AS n_items,
       count(ci.playlist_id) FILTER (WHERE ci.reason IS NULL) AS n_usable,
       count(ci.playlist_id) FILTER (WHERE ci.reason IS NOT NULL) AS n_rejected,
       count(DISTINCT ci.first_name) FILTER (WHERE ci.reason IS NULL) AS n_artists,
       count(DISTINCT ci.track_id) FILTER (WHERE ci.reason IS NULL) AS n_tracks
FROM heads h LEFT JOIN current_items ci ON ci.playlist_id = h.playlist_id
GROUP BY 1, 2, 3
