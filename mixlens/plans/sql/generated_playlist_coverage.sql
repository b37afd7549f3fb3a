-- Per playlist that generation would fill: its tracks, those already in a current playlist, and their share.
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
  FROM clean WHERE market = 'SE'
  QUALIFY track_rank <= 10
),
targets AS (
  SELECT DISTINCT playlist_id FROM playlist_requests
  WHERE playlist_id NOT IN (SELECT playlist_id FROM stored_tracks)
),
tracks AS (
  SELECT s.playlist_id, t.track_id
  FROM mix_artists s
  JOIN targets g ON g.playlist_id = s.playlist_id
  JOIN top t ON t.artist_id = s.artist_id
  WHERE s.artist_id IS NOT NULL
),
present AS (
  SELECT DISTINCT track_id FROM current_items WHERE track_type = 'track' AND track_id IS NOT NULL
)
SELECT k.playlist_id,
       count(*) AS n_tracks,
       count(p.track_id) AS n_known,
       count(p.track_id) / count(*) AS share
FROM tracks k LEFT JOIN present p ON p.track_id = k.track_id
GROUP BY k.playlist_id
