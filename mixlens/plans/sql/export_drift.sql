-- Each labelled artist file against its playlist's current usable entries, in order.
WITH cleaned AS (
  SELECT path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM artist_lines
),
lines AS (
  SELECT path, line_no,
         CASE WHEN line_no = 1 AND starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END AS artist
  FROM cleaned
),
files AS (
  SELECT s.source_name, s.playlist_id, count(*) AS n_lines, list(l.artist ORDER BY l.line_no) AS artists
  FROM lines l JOIN source_labels s ON s.source_name = l.path
  GROUP BY 1, 2
),
resolved AS (
  SELECT *
  FROM current_items
  QUALIFY row_number() OVER (PARTITION BY playlist_id, pos ORDER BY fetched_at DESC, "offset" DESC) = 1
),
entries AS (
  SELECT playlist_id, count(*) AS n, list(first_name ORDER BY pos) AS artists
  FROM resolved WHERE reason IS NULL GROUP BY 1
)
SELECT f.source_name, f.playlist_id, f.n_lines, coalesce(e.n, 0) AS n_entries,
       f.artists = coalesce(e.artists, []) AS same
FROM files f LEFT JOIN entries e ON e.playlist_id = f.playlist_id
