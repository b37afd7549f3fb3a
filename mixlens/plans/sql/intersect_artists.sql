-- Per group, artists with usable current entries in every slot, with per-slot counts in slot order.
WITH counts AS (
  SELECT playlist_id, first_name AS artist, count(*) AS n
  FROM current_items WHERE reason IS NULL GROUP BY 1, 2
),
slots AS (SELECT DISTINCT group_id, slot, playlist_id FROM compare_groups),
width AS (SELECT group_id, count(*) AS w FROM slots GROUP BY 1),
per AS (
  SELECT s.group_id, c.artist, count(*) AS k, list(c.n ORDER BY s.slot) AS counts
  FROM slots s JOIN counts c ON c.playlist_id = s.playlist_id
  GROUP BY 1, 2
)
SELECT p.group_id, p.artist, p.counts
FROM per p JOIN width w ON w.group_id = p.group_id
WHERE p.k = w.w
