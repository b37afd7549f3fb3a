-- Primary artist names used with two or more artist ids.
SELECT first_name AS artist,
       list_sort(list_distinct(list_filter(list(first_id), lambda x: x IS NOT NULL))) AS artist_ids,
       count(*) AS n_entries
FROM current_items
WHERE reason IS NULL
GROUP BY 1
HAVING count(DISTINCT first_id) >= 2
