-- Per playlist: snapshots, rows, exact repeats, fetch span and current snapshot.
WITH copies AS (
  SELECT id, snapshot_id, name, fetched_at, tracks, count(*) AS c
  FROM playlist_docs GROUP BY ALL
)
SELECT id AS playlist_id, count(DISTINCT snapshot_id) AS n_snapshots, sum(c) AS n_rows,
       sum(c - 1) AS n_repeats, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_max(snapshot_id, (fetched_at, snapshot_id)) AS current_snapshot
FROM (SELECT id, snapshot_id, fetched_at, c FROM copies)
GROUP BY 1
