-- Group slots whose playlist is unknown, has no usable entry, or repeats an earlier slot.
WITH known AS (SELECT DISTINCT id FROM playlist_docs),
filled AS (SELECT DISTINCT playlist_id FROM current_items WHERE reason IS NULL),
checked AS (
  SELECT g.group_id, g.slot, g.playlist_id,
         CASE WHEN g.playlist_id NOT IN (SELECT id FROM known) THEN 'unknown_playlist'
              WHEN g.playlist_id NOT IN (SELECT playlist_id FROM filled) THEN 'empty_playlist'
              WHEN EXISTS (
                SELECT 1 FROM compare_groups h
                WHERE h.group_id = g.group_id AND h.playlist_id = g.playlist_id AND h.slot < g.slot
              ) THEN 'repeated_playlist' END AS reason
  FROM compare_groups g
)
SELECT * FROM checked WHERE reason IS NOT NULL
