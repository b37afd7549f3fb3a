-- One row per item of every document row, with its absolute position.
WITH items AS (
  SELECT id, snapshot_id, fetched_at, coalesce(tracks."offset", 0) AS off,
         unnest(range(len(tracks.items))) AS idx, unnest(tracks.items) AS item
  FROM playlist_docs
)
SELECT id AS playlist_id, snapshot_id, fetched_at, CAST(off + idx AS BIGINT) AS pos, item.track.id AS track_id
FROM items
