-- Each append row's position after the stored tracks, batches in time order, or unknown_playlist.
WITH bt AS (SELECT batch_id, min(requested_at) AS batch_at FROM track_appends GROUP BY 1),
start AS (SELECT playlist_id, max(pos) + 1 AS s FROM stored_tracks GROUP BY 1),
timed AS (SELECT a.*, b.batch_at FROM track_appends a JOIN bt b ON b.batch_id = a.batch_id)
SELECT t.append_id, t.playlist_id,
       CAST(coalesce(st.s, 0)
            + row_number() OVER (PARTITION BY t.playlist_id ORDER BY t.batch_at, t.batch_id, t.batch_pos, t.append_id)
            - 1 AS BIGINT) AS pos,
       t.track_id, 'added' AS status
FROM timed t LEFT JOIN start st ON st.playlist_id = t.playlist_id
WHERE t.playlist_id IN (SELECT playlist_id FROM stored_playlists)
UNION ALL
SELECT append_id, playlist_id, CAST(NULL AS BIGINT), track_id, 'unknown_playlist'
FROM track_appends
WHERE playlist_id NOT IN (SELECT playlist_id FROM stored_playlists)
