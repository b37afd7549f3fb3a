-- Exported texts with '?' and the known names that agree with them at every other place.
WITH cleaned AS (
  SELECT line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l
  FROM artist_lines
),
texts AS (
  SELECT CASE WHEN line_no = 1 AND starts_with(l, chr(65279)) THEN substr(l, 2) ELSE l END AS damaged,
         count(*) AS n_lines
  FROM cleaned GROUP BY 1 HAVING damaged LIKE '%?%'
),
items AS (SELECT unnest(tracks.items) AS item FROM playlist_docs),
names AS (
  SELECT DISTINCT nfc_normalize(item.track.artists[1].name) AS name
  FROM items WHERE item.track.artists[1].name IS NOT NULL
),
pairs AS (
  SELECT damaged, name
  FROM (SELECT damaged, nfc_normalize(damaged) AS t FROM texts) JOIN names ON length(t) = length(name)
  WHERE len(list_filter(list_zip(string_split(t, ''), string_split(name, '')), lambda p:
    p[1] <> p[2] AND NOT (p[1] = '?' AND unicode(p[2]) > 127))) = 0
),
found AS (SELECT damaged, list(name ORDER BY name) AS matches FROM pairs GROUP BY 1)
SELECT damaged, n_lines, coalesce(matches, []) AS matches FROM texts LEFT JOIN found USING (damaged)
