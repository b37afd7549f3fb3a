-- Playlists and items per track id, over items that are tracks with an id.
SELECT track_id, count(DISTINCT playlist_id) AS n_playlists, count(*) AS n_entries
FROM current_items
WHERE track_type = 'track' AND track_id IS NOT NULL
GROUP BY 1
