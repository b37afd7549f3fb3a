-- Per comparison group: slots, distinct and unknown playlists, and artists shared by every slot.
WITH sets AS (SELECT DISTINCT playlist_id, first_name AS artist FROM current_items WHERE reason IS NULL),
known AS (SELECT DISTINCT id FROM playlist_docs),
shape AS (
  SELECT group_id, count(*) AS n_slots, count(DISTINCT playlist_id) AS n_playlists,
         count(*) FILTER (WHERE playlist_id NOT IN (SELECT id FROM known)) AS n_unknown
  FROM compare_groups GROUP BY 1
),
slots AS (SELECT DISTINCT group_id, slot, playlist_id FROM compare_groups),
width AS (SELECT group_id, count(DISTINCT slot) AS n FROM slots GROUP BY 1),
hits AS (
  SELECT s.group_id, x.artist, count(DISTINCT s.slot) AS k
  FROM slots s JOIN sets x ON x.playlist_id = s.playlist_id
  GROUP BY 1, 2
),
common AS (
  SELECT h.group_id, count(*) AS n_common
  FROM hits h JOIN width w ON w.group_id = h.group_id
  WHERE h.k = w.n
  GROUP BY 1
)
SELECT shape.group_id, n_slots, n_playlists, n_unknown, coalesce(common.n_common, 0) AS n_common
FROM shape LEFT JOIN common ON common.group_id = shape.group_id
