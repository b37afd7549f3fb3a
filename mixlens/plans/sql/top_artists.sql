-- The 100 primary artists with the most usable entries (ties: name), with their reach.
WITH a AS (
  SELECT first_name AS artist, count(*) AS n_entries, count(DISTINCT playlist_id) AS n_playlists
  FROM current_items WHERE reason IS NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY n_entries DESC, artist) AS BIGINT) AS rank,
       artist, n_entries, n_playlists
FROM a
QUALIFY rank <= 100
