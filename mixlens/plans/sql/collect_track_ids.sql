-- Each artist's ten best track ids per market as one ordered list.
WITH clean AS (
  SELECT artist_id, upper(trim(market)) AS market, track_id, score
  FROM track_catalog
  QUALIFY row_number() OVER (
    PARTITION BY artist_id, upper(trim(market)), track_id
    ORDER BY fetched_at DESC, score DESC NULLS LAST) = 1
),
top AS (
  SELECT artist_id, market, track_id,
         row_number() OVER (PARTITION BY artist_id, market ORDER BY score DESC NULLS LAST, track_id) AS r
  FROM clean
  QUALIFY r <= 10
)
SELECT artist_id, market, list(track_id ORDER BY r) AS track_ids
FROM top
GROUP BY 1, 2
