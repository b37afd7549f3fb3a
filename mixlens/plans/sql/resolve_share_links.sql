-- Ids named by qualifying links, with link counts, and whether a playlist or catalog artist has the id.
WITH parsed AS (
  SELECT shared_at,
         regexp_extract(url, '^[^:]+://[^/]+/([a-z]+)/', 1) AS kind,
         regexp_extract(url, '^[^:]+://[^/]+/[a-z]+/([A-Za-z0-9]+)', 1) AS id
  FROM share_links
  WHERE regexp_matches(url, '^(?i:https?)://[^/?#\s]+/(playlist|artist)/[A-Za-z0-9]+([?#]\S*)?$')
),
per_id AS (
  SELECT kind, id, count(*) AS n_links, max(shared_at) AS last_shared FROM parsed GROUP BY 1, 2
),
playlists AS (
  SELECT id, arg_max(name, (fetched_at, snapshot_id)) AS name FROM playlist_docs GROUP BY 1
),
artists AS (SELECT DISTINCT artist_id FROM track_catalog)
SELECT p.kind, p.id, p.n_links, p.last_shared,
       CASE WHEN p.kind = 'playlist' THEN l.id IS NOT NULL ELSE a.artist_id IS NOT NULL END AS known,
       CASE WHEN p.kind = 'playlist' THEN l.name END AS name
FROM per_id p
LEFT JOIN playlists l ON p.kind = 'playlist' AND l.id = p.id
LEFT JOIN artists a ON p.kind = 'artist' AND a.artist_id = p.id
