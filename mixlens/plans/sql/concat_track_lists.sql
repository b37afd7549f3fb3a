-- Each seeded playlist's tracks: its seed artists' top ten SE tracks, in slot then rank order.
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
)
SELECT s.playlist_id,
       CAST(row_number() OVER (PARTITION BY s.playlist_id ORDER BY s.slot, t.track_rank) - 1 AS BIGINT) AS pos,
       s.slot, s.artist_id, t.track_id
FROM mix_artists s JOIN top t ON t.artist_id = s.artist_id
WHERE s.artist_id IS NOT NULL
