-- Document rows of playlists that some comparison group names, each row once.
SELECT id, snapshot_id, fetched_at, coalesce(tracks."offset", 0) AS "offset",
       coalesce(len(tracks.items), 0) AS n_items
FROM playlist_docs
WHERE id IN (SELECT playlist_id FROM compare_groups)
