-- Per owner: stored playlists, public ones, ones without tracks, and their tracks.
WITH t AS (SELECT playlist_id, count(*) AS n FROM stored_tracks GROUP BY 1)
SELECT p.owner_id, count(*) AS n_playlists,
       count(*) FILTER (WHERE p.is_public) AS n_public,
       count(*) FILTER (WHERE t.n IS NULL) AS n_empty,
       coalesce(sum(t.n), 0) AS n_tracks
FROM stored_playlists p LEFT JOIN t ON t.playlist_id = p.playlist_id
GROUP BY 1
