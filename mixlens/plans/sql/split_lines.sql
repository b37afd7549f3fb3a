-- Each request description split at line feeds, empty pieces kept, numbered from 0.
WITH parts AS (
  SELECT request_id, string_split(description, chr(10)) AS p
  FROM playlist_requests WHERE description IS NOT NULL
)
SELECT request_id, CAST(unnest(range(len(p))) AS BIGINT) AS line_no, unnest(p) AS line
FROM parts
