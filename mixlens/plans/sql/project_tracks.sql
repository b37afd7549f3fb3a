-- Usable items of every current snapshot, one per position, with name, primary artist and type.
WITH resolved AS (
  SELECT *
  FROM current_items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, pos ORDER BY fetched_at DESC, "offset" DESC) = 1
)
SELECT playlist_id, pos, track_name, first_name AS artist, track_type FROM resolved WHERE reason IS NULL
