-- Per artist: its distinct markets in order, their number, and its distinct track ids.
SELECT artist_id,
       list_sort(list_distinct(list(upper(trim(market))))) AS markets,
       count(DISTINCT upper(trim(market))) AS n_markets,
       count(DISTINCT track_id) AS n_tracks
FROM track_catalog
GROUP BY 1
