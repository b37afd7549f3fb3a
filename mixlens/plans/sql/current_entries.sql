-- Items of every playlist's current snapshot, one row per item of each
-- distinct page (rows with equal offset count once), with the reject reason.
WITH heads AS (
  SELECT id, arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
  FROM playlist_docs GROUP BY id
),
pages AS (
  SELECT d.id AS playlist_id, d.snapshot_id, coalesce(d.tracks."offset", 0) AS "offset",
         arg_max(d.tracks.items, d.fetched_at) AS items, max(d.fetched_at) AS fetched_at
  FROM playlist_docs d JOIN heads h ON d.id = h.id AND d.snapshot_id = h.snapshot_id
  GROUP BY 1, 2, 3
),
items AS (
  SELECT playlist_id, snapshot_id, "offset", fetched_at,
         unnest(range(len(items))) AS idx, unnest(items) AS item
  FROM pages
)
SELECT playlist_id, snapshot_id, "offset", fetched_at, CAST("offset" + idx AS BIGINT) AS pos,
       item.track.id AS track_id, item.track.name AS track_name, item.track.type AS track_type,
       item.track.artists AS artists,
       CASE WHEN item.track IS NULL THEN 'null_track'
            WHEN item.track.type IS DISTINCT FROM 'track' THEN 'not_a_track'
            WHEN len(item.track.artists) IS NULL OR len(item.track.artists) = 0
                 OR item.track.artists[1].name IS NULL THEN 'no_artist' END AS reason,
       item.track.artists[1].name AS first_name, item.track.artists[1].id AS first_id
FROM items
