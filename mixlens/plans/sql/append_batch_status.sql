-- Per append batch: target, size, distinct tracks, time span, and whether its playlist is stored.
SELECT a.batch_id, min(a.playlist_id) AS playlist_id, count(*) AS n_tracks,
       count(DISTINCT a.track_id) AS n_distinct, min(a.requested_at) AS first_at,
       max(a.requested_at) AS last_at,
       CASE WHEN min(a.playlist_id) IN (SELECT playlist_id FROM stored_playlists)
            THEN 'applicable' ELSE 'unknown_playlist' END AS status
FROM track_appends a
GROUP BY 1
