-- Usable entries per playlist and exact primary artist name.
SELECT playlist_id, first_name AS artist, count(*) AS n
FROM current_items
WHERE reason IS NULL
GROUP BY 1, 2
