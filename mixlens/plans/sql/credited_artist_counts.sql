-- Items crediting each name (guests included, once per item) and items where it is first.
WITH credits AS (
  SELECT DISTINCT playlist_id, "offset", pos, first_name,
         unnest(list_transform(artists, lambda a: a.name)) AS artist
  FROM current_items
  WHERE track_type = 'track'
)
SELECT playlist_id, artist,
       count(*) FILTER (WHERE artist = first_name) AS n_primary,
       count(*) AS n_credited
FROM credits
WHERE artist IS NOT NULL
GROUP BY 1, 2
