-- Catalog rows of seeded artists in market SE, each row once.
SELECT artist_id, 'SE' AS market, track_id, score, fetched_at
FROM track_catalog
WHERE upper(trim(market)) = 'SE'
  AND artist_id IN (SELECT artist_id FROM mix_artists WHERE artist_id IS NOT NULL)
