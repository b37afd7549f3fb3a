-- Playlists and usable entries per primary artist name.
SELECT first_name AS artist, count(DISTINCT playlist_id) AS n_playlists, count(*) AS n_entries
FROM current_items
WHERE reason IS NULL
GROUP BY 1
