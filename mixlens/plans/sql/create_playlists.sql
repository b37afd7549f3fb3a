-- Each requested playlist: created from its latest request, or the stored row when it exists.
WITH latest AS (
  SELECT * FROM playlist_requests
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT l.playlist_id,
       CASE WHEN s.playlist_id IS NULL THEN 'created' ELSE 'exists' END AS status,
       CASE WHEN s.playlist_id IS NULL THEN l.owner_id ELSE s.owner_id END AS owner_id,
       CASE WHEN s.playlist_id IS NULL THEN l.name ELSE s.name END AS name,
       CASE WHEN s.playlist_id IS NULL THEN l.description ELSE s.description END AS description,
       CASE WHEN s.playlist_id IS NULL THEN coalesce(l.is_public, false) ELSE s.is_public END AS is_public
FROM latest l LEFT JOIN stored_playlists s ON s.playlist_id = l.playlist_id
