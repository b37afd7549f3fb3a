-- Artist ids credited first under two or more exact names.
SELECT first_id AS artist_id, list_sort(list_distinct(list(first_name))) AS names,
       count(DISTINCT first_name) AS n_names
FROM current_items
WHERE reason IS NULL AND first_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT first_name) >= 2
