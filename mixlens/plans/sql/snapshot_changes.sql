-- Positions whose track id differs between each playlist's two latest snapshots.
WITH snaps AS (
  SELECT id, snapshot_id, max(fetched_at) AS t FROM playlist_docs GROUP BY 1, 2
),
ranked AS (
  SELECT id, snapshot_id, row_number() OVER (PARTITION BY id ORDER BY t DESC, snapshot_id DESC) AS r
  FROM snaps
),
pages AS (
  SELECT d.id, k.r, coalesce(d.tracks."offset", 0) AS off,
         arg_max(d.tracks.items, d.fetched_at) AS items, max(d.fetched_at) AS f
  FROM playlist_docs d JOIN ranked k ON k.id = d.id AND k.snapshot_id = d.snapshot_id
  WHERE k.r <= 2
  GROUP BY 1, 2, 3
),
items AS (
  SELECT id, r, off, f, unnest(range(len(items))) AS idx, unnest(items) AS item FROM pages
),
placed AS (
  SELECT id, r, off + idx AS pos, item.track.id AS track_id
  FROM items
  QUALIFY row_number() OVER (PARTITION BY id, r, off + idx ORDER BY f DESC, off DESC) = 1
),
o AS (SELECT * FROM placed WHERE r = 2),
n AS (SELECT * FROM placed WHERE r = 1)
SELECT coalesce(o.id, n.id) AS playlist_id, CAST(coalesce(o.pos, n.pos) AS BIGINT) AS pos,
       o.track_id AS old_track_id, n.track_id AS new_track_id
FROM o FULL JOIN n ON o.id = n.id AND o.pos = n.pos
WHERE coalesce(o.id, n.id) IN (SELECT id FROM ranked WHERE r = 2)
  AND o.track_id IS DISTINCT FROM n.track_id
