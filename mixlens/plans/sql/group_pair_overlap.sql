-- Shared and combined distinct artists for every pair of slots in each comparison group.
WITH sets AS (SELECT DISTINCT playlist_id, first_name AS artist FROM current_items WHERE reason IS NULL),
sizes AS (SELECT playlist_id, count(*) AS n FROM sets GROUP BY 1),
g AS (SELECT DISTINCT group_id, slot, playlist_id FROM compare_groups),
pairs AS (
  SELECT a.group_id, a.slot AS slot_a, b.slot AS slot_b, a.playlist_id AS pa, b.playlist_id AS pb
  FROM g a JOIN g b ON a.group_id = b.group_id AND a.slot < b.slot
),
common AS (
  SELECT p.group_id, p.slot_a, p.slot_b, count(*) AS c
  FROM pairs p
  JOIN sets s1 ON s1.playlist_id = p.pa
  JOIN sets s2 ON s2.playlist_id = p.pb AND s2.artist = s1.artist
  GROUP BY 1, 2, 3
),
scored AS (
  SELECT p.group_id, p.slot_a, p.slot_b, coalesce(c.c, 0) AS n_common,
         coalesce(sa.n, 0) + coalesce(sb.n, 0) - coalesce(c.c, 0) AS n_union
  FROM pairs p
  LEFT JOIN common c ON c.group_id = p.group_id AND c.slot_a = p.slot_a AND c.slot_b = p.slot_b
  LEFT JOIN sizes sa ON sa.playlist_id = p.pa
  LEFT JOIN sizes sb ON sb.playlist_id = p.pb
)
SELECT group_id, slot_a, slot_b, n_common, n_union,
       CASE WHEN n_union = 0 THEN NULL ELSE n_common / n_union END AS jaccard
FROM scored
