-- Lines of labelled artist files with their playlist and cleaned artist text.
WITH cleaned AS (
  SELECT path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM artist_lines
)
SELECT c.path, c.line_no, s.playlist_id,
       CASE WHEN c.line_no = 1 AND starts_with(c.l, chr(65279)) THEN substr(c.l, 2) ELSE c.l END AS artist
FROM cleaned c JOIN source_labels s ON s.source_name = c.path
