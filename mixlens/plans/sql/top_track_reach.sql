-- For each artist's ten best SE tracks, the current playlists with a usable entry of the track.
WITH clean AS (
  SELECT artist_id, upper(trim(market)) AS market, track_id, score
  FROM track_catalog
  QUALIFY row_number() OVER (
    PARTITION BY artist_id, upper(trim(market)), track_id
    ORDER BY fetched_at DESC, score DESC NULLS LAST) = 1
),
top AS (
  SELECT artist_id, track_id,
         row_number() OVER (PARTITION BY artist_id ORDER BY score DESC NULLS LAST, track_id) AS track_rank
  FROM clean
  WHERE market = 'SE'
  QUALIFY track_rank <= 10
),
reach AS (
  SELECT track_id, count(DISTINCT playlist_id) AS n
  FROM current_items WHERE reason IS NULL GROUP BY 1
)
SELECT t.artist_id, CAST(t.track_rank AS BIGINT) AS track_rank, t.track_id, coalesce(r.n, 0) AS n_playlists
FROM top t LEFT JOIN reach r ON r.track_id = t.track_id
