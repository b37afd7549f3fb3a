-- The kind and id named by each shared link, NULL unless the link is exactly
-- http(s)://<host>/playlist/<id> or /artist/<id> (query and fragment allowed).
SELECT url, shared_at,
       CASE WHEN regexp_matches(url, '^(?i:https?)://[^/?#\s]+/(playlist|artist)/[A-Za-z0-9]+([?#]\S*)?$')
            THEN regexp_extract(url, '^[^:]+://[^/]+/([a-z]+)/', 1) END AS kind,
       CASE WHEN regexp_matches(url, '^(?i:https?)://[^/?#\s]+/(playlist|artist)/[A-Za-z0-9]+([?#]\S*)?$')
            THEN regexp_extract(url, '^[^:]+://[^/]+/[a-z]+/([A-Za-z0-9]+)', 1) END AS id
FROM share_links
