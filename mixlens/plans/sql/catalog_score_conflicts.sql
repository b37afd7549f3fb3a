-- Catalog keys seen with two or more scores (NULL is a value), with the score that counts.
SELECT artist_id, upper(trim(market)) AS market, track_id, count(*) AS n_rows,
       min(score) AS min_score, max(score) AS max_score,
       arg_max(score, (fetched_at, coalesce(score, -1))) AS latest_score
FROM track_catalog
GROUP BY 1, 2, 3
HAVING count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) >= 2
