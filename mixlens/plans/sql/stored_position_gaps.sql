-- Stored playlists whose positions are not exactly 0..n-1, with the first missing position.
WITH s AS (
  SELECT playlist_id, count(*) AS n, count(DISTINCT pos) AS d, min(pos) AS lo, max(pos) AS hi
  FROM stored_tracks GROUP BY 1
),
bad AS (SELECT * FROM s WHERE d <> n OR lo <> 0 OR hi <> n - 1),
candidates AS (SELECT playlist_id, unnest(range(0, hi + 1)) AS p FROM bad),
missing AS (
  SELECT c.playlist_id, min(c.p) AS first_gap
  FROM candidates c
  WHERE NOT EXISTS (SELECT 1 FROM stored_tracks t WHERE t.playlist_id = c.playlist_id AND t.pos = c.p)
  GROUP BY 1
)
SELECT b.playlist_id, b.n AS n_tracks, b.hi AS max_pos, m.first_gap
FROM bad b LEFT JOIN missing m ON m.playlist_id = b.playlist_id
