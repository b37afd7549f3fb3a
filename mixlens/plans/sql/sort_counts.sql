-- Each playlist's artists numbered from 1 by count ascending, then name.
WITH counts AS (
  SELECT playlist_id, first_name AS artist, count(*) AS n
  FROM current_items WHERE reason IS NULL GROUP BY 1, 2
)
SELECT playlist_id, CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY n, artist) AS BIGINT) AS ordinal,
       artist, n
FROM counts
