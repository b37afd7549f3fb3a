-- One row per playlist: current snapshot, latest name and time, and the snapshot's
-- distinct pages and their items (each offset once).
WITH heads AS (
  SELECT id,
         arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id,
         arg_max(name, (fetched_at, snapshot_id)) AS name,
         max(fetched_at) AS fetched_at
  FROM playlist_docs GROUP BY id
),
pages AS (
  SELECT d.id, coalesce(d.tracks."offset", 0) AS "offset",
         arg_max(coalesce(len(d.tracks.items), 0), d.fetched_at) AS n
  FROM playlist_docs d JOIN heads h ON d.id = h.id AND d.snapshot_id = h.snapshot_id
  GROUP BY 1, 2
)
SELECT h.id AS playlist_id, h.snapshot_id, h.name, h.fetched_at,
       count(*) AS n_pages, CAST(sum(p.n) AS BIGINT) AS n_items
FROM heads h JOIN pages p ON p.id = h.id
GROUP BY 1, 2, 3, 4
