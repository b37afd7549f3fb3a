-- Each request's create body: name, description and public, NULLs as null.
SELECT request_id, CAST(json_object('name', name, 'description', description, 'public', is_public) AS VARCHAR) AS body
FROM playlist_requests
