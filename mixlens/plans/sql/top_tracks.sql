-- Each artist's ten best tracks per market in the cleaned catalog, by score (NULL last), then id.
WITH clean AS (
  SELECT artist_id, upper(trim(market)) AS market, track_id, score
  FROM track_catalog
  QUALIFY row_number() OVER (
    PARTITION BY artist_id, upper(trim(market)), track_id
    ORDER BY fetched_at DESC, score DESC NULLS LAST) = 1
)
SELECT artist_id, market,
       CAST(row_number() OVER (PARTITION BY artist_id, market ORDER BY score DESC NULLS LAST, track_id) AS BIGINT)
         AS track_rank,
       track_id, score
FROM clean
QUALIFY track_rank <= 10
