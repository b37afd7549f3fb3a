-- Playlists requested more than once: request count, span, names, and whether the name changed.
SELECT playlist_id, count(*) AS n_requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       count(DISTINCT name) AS n_names,
       arg_max(name, (requested_at, request_id)) <> arg_min(name, (requested_at, request_id)) AS renamed
FROM playlist_requests
GROUP BY 1
HAVING count(*) >= 2
