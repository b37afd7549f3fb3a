-- One row per (artist_id, market, track_id): the latest fetched row (ties: greater score, NULL lowest).
SELECT artist_id, upper(trim(market)) AS market, track_id, score, track_name, fetched_at
FROM track_catalog
QUALIFY row_number() OVER (
  PARTITION BY artist_id, upper(trim(market)), track_id
  ORDER BY fetched_at DESC, score DESC NULLS LAST) = 1
