-- Each exported line's artist: one trailing CR removed and, on line 1, one leading BOM.
WITH cleaned AS (
  SELECT path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM artist_lines
)
SELECT path, line_no,
       CASE WHEN line_no = 1 AND starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END AS artist
FROM cleaned
