-- Every catalog row as stored.
SELECT artist_id, market, track_id, score, track_name, fetched_at FROM track_catalog
