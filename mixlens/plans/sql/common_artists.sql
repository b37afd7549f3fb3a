-- Artists with usable entries in each of a group's slots 0, 1 and 2, with the three counts.
WITH counts AS (
  SELECT playlist_id, first_name AS artist, count(*) AS n
  FROM current_items WHERE reason IS NULL GROUP BY 1, 2
),
g AS (SELECT DISTINCT group_id, slot, playlist_id FROM compare_groups WHERE slot IN (0, 1, 2)),
complete AS (SELECT group_id FROM g GROUP BY 1 HAVING count(DISTINCT slot) = 3)
SELECT g.group_id, c.artist,
       max(c.n) FILTER (WHERE g.slot = 0) AS n_a,
       max(c.n) FILTER (WHERE g.slot = 1) AS n_b,
       max(c.n) FILTER (WHERE g.slot = 2) AS n_c
FROM g JOIN counts c ON c.playlist_id = g.playlist_id
WHERE g.group_id IN (SELECT group_id FROM complete)
GROUP BY 1, 2
HAVING count(DISTINCT g.slot) = 3
