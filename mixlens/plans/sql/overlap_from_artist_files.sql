-- Per group, artists found in every slot's labelled artist files, with per-slot line counts.
WITH cleaned AS (
  SELECT path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM artist_lines
),
lines AS (
  SELECT path, CASE WHEN line_no = 1 AND starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END AS artist
  FROM cleaned
),
counts AS (
  SELECT s.playlist_id, l.artist, count(*) AS n
  FROM lines l JOIN source_labels s ON s.source_name = l.path
  GROUP BY 1, 2
),
slots AS (SELECT DISTINCT group_id, slot, playlist_id FROM compare_groups),
width AS (SELECT group_id, count(*) AS w FROM slots GROUP BY 1),
per AS (
  SELECT s.group_id, c.artist, count(*) AS k, list(c.n ORDER BY s.slot) AS counts
  FROM slots s JOIN counts c ON c.playlist_id = s.playlist_id
  GROUP BY 1, 2
)
SELECT p.group_id, p.artist, p.counts
FROM per p JOIN width w ON w.group_id = p.group_id
WHERE p.k = w.w
