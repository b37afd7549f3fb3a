-- Seed rows that cannot contribute SE tracks, with the first reason that applies.
WITH cat AS (
  SELECT artist_id, bool_or(upper(trim(market)) = 'SE') AS has_se FROM track_catalog GROUP BY 1
),
checked AS (
  SELECT m.playlist_id, m.slot, m.artist_id,
         CASE WHEN m.artist_id IS NULL THEN 'null_artist'
              WHEN c.artist_id IS NULL THEN 'unknown_artist'
              WHEN NOT c.has_se THEN 'no_se_tracks' END AS reason
  FROM mix_artists m LEFT JOIN cat c ON c.artist_id = m.artist_id
)
SELECT * FROM checked WHERE reason IS NOT NULL
