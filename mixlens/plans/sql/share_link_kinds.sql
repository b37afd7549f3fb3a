-- Links per UTC day and kind of id they name, with the distinct ids of each kind.
WITH parsed AS (
  SELECT CAST(shared_at AS DATE) AS day,
         CASE WHEN regexp_matches(url, '^(?i:https?)://[^/?#\s]+/(playlist|artist)/[A-Za-z0-9]+([?#]\S*)?$')
              THEN regexp_extract(url, '^[^:]+://[^/]+/([a-z]+)/', 1) ELSE 'other' END AS kind,
         CASE WHEN regexp_matches(url, '^(?i:https?)://[^/?#\s]+/(playlist|artist)/[A-Za-z0-9]+([?#]\S*)?$')
              THEN regexp_extract(url, '^[^:]+://[^/]+/[a-z]+/([A-Za-z0-9]+)', 1) END AS id
  FROM share_links
)
SELECT day, kind, count(*) AS n_links, count(DISTINCT id) AS n_ids FROM parsed GROUP BY 1, 2
