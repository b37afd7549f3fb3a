-- The create and add-track calls generation would send, numbered per playlist in sending order.
WITH latest AS (
  SELECT * FROM playlist_requests
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY requested_at DESC, request_id DESC) = 1
),
clean AS (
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
)
SELECT playlist_id, CAST(0 AS BIGINT) AS seq, 'create' AS kind,
       CAST(json_object('name', name, 'description', description, 'public', coalesce(is_public, false)) AS VARCHAR)
         AS payload
FROM latest
WHERE playlist_id NOT IN (SELECT playlist_id FROM stored_playlists)
UNION ALL
SELECT s.playlist_id,
       CAST(row_number() OVER (PARTITION BY s.playlist_id ORDER BY s.slot, t.track_rank) AS BIGINT),
       'add', 'music%3Atrack%3A' || t.track_id
FROM mix_artists s
JOIN targets g ON g.playlist_id = s.playlist_id
JOIN top t ON t.artist_id = s.artist_id
WHERE s.artist_id IS NOT NULL
