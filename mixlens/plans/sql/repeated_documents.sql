-- Sets of two or more identical document rows (every column, nested items included).
SELECT id, snapshot_id, tracks."offset" AS "offset", fetched_at, count(*) AS copies
FROM playlist_docs
GROUP BY id, snapshot_id, name, fetched_at, tracks
HAVING count(*) >= 2
