-- Per requested playlist: seeds, seeds with SE tracks, tracks it would get, and whether it has tracks.
WITH clean AS (
  SELECT artist_id, upper(trim(market)) AS market, track_id, score
  FROM track_catalog
  QUALIFY row_number() OVER (
    PARTITION BY artist_id, upper(trim(market)), track_id
    ORDER BY fetched_at DESC, score DESC NULLS LAST) = 1
),
top AS (
  SELECT artist_id, count(*) AS n
  FROM (
    SELECT artist_id,
           row_number() OVER (PARTITION BY artist_id ORDER BY score DESC NULLS LAST, track_id) AS r
    FROM clean WHERE market = 'SE'
  )
  WHERE r <= 10
  GROUP BY 1
),
req AS (SELECT DISTINCT playlist_id FROM playlist_requests)
SELECT r.playlist_id, count(s.slot) AS n_seeds, count(t.n) AS n_useful,
       coalesce(sum(t.n), 0) AS n_tracks,
       r.playlist_id IN (SELECT playlist_id FROM stored_tracks) AS has_tracks
FROM req r
LEFT JOIN mix_artists s ON s.playlist_id = r.playlist_id
LEFT JOIN top t ON t.artist_id = s.artist_id
GROUP BY r.playlist_id
