-- Current snapshots whose pages, in offset order, do not tile positions from 0.
WITH heads AS (
  SELECT id, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id FROM playlist_docs GROUP BY id
),
pages AS (
  SELECT d.id, h.snapshot_id, coalesce(d.tracks."offset", 0) AS off,
         arg_max(coalesce(len(d.tracks.items), 0), d.fetched_at) AS n
  FROM playlist_docs d JOIN heads h ON d.id = h.id AND d.snapshot_id = h.snapshot_id
  GROUP BY 1, 2, 3
),
walked AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY id ORDER BY off ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS expected
  FROM pages
)
SELECT id AS playlist_id, snapshot_id, count(*) AS n_pages, CAST(sum(n) AS BIGINT) AS n_items,
       CAST(arg_min(expected, off) FILTER (WHERE off <> expected) AS BIGINT) AS gap_at
FROM walked
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE off <> expected) > 0
