-- Track ids held at two or more positions of a playlist's current snapshot, with the positions.
WITH resolved AS (
  SELECT *
  FROM current_items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, pos ORDER BY fetched_at DESC, "offset" DESC) = 1
)
SELECT playlist_id, track_id, count(*) AS n, list(pos ORDER BY pos) AS positions
FROM resolved
WHERE track_type = 'track' AND track_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 2
