-- Unusable items of every current snapshot, one per position, with the first reason that applies.
WITH resolved AS (
  SELECT *
  FROM current_items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, pos ORDER BY fetched_at DESC, "offset" DESC) = 1
)
SELECT playlist_id, pos, track_id, reason FROM resolved WHERE reason IS NOT NULL
