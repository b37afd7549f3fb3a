-- Each playlist's most frequent primary artist (ties: least name) and its share of usable entries.
WITH counts AS (
  SELECT playlist_id, first_name AS artist, count(*) AS n
  FROM current_items WHERE reason IS NULL GROUP BY 1, 2
)
SELECT playlist_id, artist, n, n / sum(n) OVER (PARTITION BY playlist_id) AS share
FROM counts
QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY n DESC, artist) = 1
