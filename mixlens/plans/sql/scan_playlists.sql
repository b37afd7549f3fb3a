-- Every document row: playlist, snapshot, time, page offset, size and track ids in item order.
SELECT id, snapshot_id, fetched_at, coalesce(tracks."offset", 0) AS "offset",
       coalesce(len(tracks.items), 0) AS n_items,
       coalesce(list_transform(tracks.items, lambda x: x.track.id), []) AS track_ids
FROM playlist_docs
