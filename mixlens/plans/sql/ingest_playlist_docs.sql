-- Every item of every current snapshot, one per position, with its fields and reject reason.
WITH resolved AS (
  SELECT *
  FROM current_items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, pos ORDER BY fetched_at DESC, "offset" DESC) = 1
)
SELECT playlist_id, snapshot_id, pos, track_id, track_name, track_type,
       CASE WHEN reason IS NULL THEN first_name END AS artist,
       CASE WHEN reason IS NULL THEN first_id END AS artist_id,
       reason
FROM resolved
