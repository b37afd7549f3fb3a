-- Per playlist and pair of consecutive snapshots (ordered by latest fetch, ties by snapshot id):
-- distinct track ids added, removed, moved (first position changed) and kept (same first position).
WITH snaps AS (
  SELECT id AS playlist_id, snapshot_id, max(fetched_at) AS t FROM playlist_docs GROUP BY 1, 2
),
seq AS (
  SELECT playlist_id, snapshot_id,
         row_number() OVER (PARTITION BY playlist_id ORDER BY t ASC NULLS FIRST, snapshot_id ASC NULLS FIRST) AS seq
  FROM snaps
),
pages AS (
  SELECT id AS playlist_id, snapshot_id, coalesce(tracks."offset", 0) AS off,
         arg_max(tracks.items, fetched_at) AS items, max(fetched_at) AS f
  FROM playlist_docs
  GROUP BY 1, 2, 3
),
items AS (
  SELECT playlist_id, snapshot_id, off, f, unnest(range(len(items))) AS idx, unnest(items) AS item FROM pages
),
placed AS (
  SELECT playlist_id, snapshot_id, off + idx AS pos, item.track.id AS track_id
  FROM items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, snapshot_id, off + idx ORDER BY f DESC, off DESC) = 1
),
firsts AS (
  SELECT p.playlist_id, s.seq, p.track_id, min(p.pos) AS pos
  FROM placed p JOIN seq s ON s.playlist_id = p.playlist_id AND s.snapshot_id = p.snapshot_id
  WHERE p.track_id IS NOT NULL
  GROUP BY 1, 2, 3
),
pairs AS (
  SELECT n.playlist_id, n.seq, o.snapshot_id AS old_snapshot, n.snapshot_id AS new_snapshot
  FROM seq n JOIN seq o ON o.playlist_id = n.playlist_id AND o.seq = n.seq - 1
),
matched AS (
  SELECT coalesce(n.playlist_id, o.playlist_id) AS playlist_id, coalesce(n.seq, o.seq + 1) AS seq,
         o.pos AS old_pos, n.pos AS new_pos
  FROM (SELECT * FROM firsts) o
  FULL JOIN firsts n ON n.playlist_id = o.playlist_id AND n.seq = o.seq + 1 AND n.track_id = o.track_id
),
counts AS (
  SELECT playlist_id, seq,
         count(*) FILTER (WHERE old_pos IS NULL) AS n_added,
         count(*) FILTER (WHERE new_pos IS NULL) AS n_removed,
         count(*) FILTER (WHERE old_pos IS NOT NULL AND new_pos IS NOT NULL AND old_pos <> new_pos) AS n_moved,
         count(*) FILTER (WHERE old_pos IS NOT NULL AND new_pos IS NOT NULL AND old_pos = new_pos) AS n_kept
  FROM matched GROUP BY 1, 2
)
SELECT p.playlist_id, p.old_snapshot, p.new_snapshot, CAST(p.seq AS BIGINT) AS new_seq,
       CAST(coalesce(c.n_added, 0) AS BIGINT) AS n_added,
       CAST(coalesce(c.n_removed, 0) AS BIGINT) AS n_removed,
       CAST(coalesce(c.n_moved, 0) AS BIGINT) AS n_moved,
       CAST(coalesce(c.n_kept, 0) AS BIGINT) AS n_kept
FROM pairs p LEFT JOIN counts c ON c.playlist_id = p.playlist_id AND c.seq = p.seq
