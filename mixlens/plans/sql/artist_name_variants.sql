-- Folded forms (NFC, surrounding Unicode white space removed, lower case) shared by
-- two or more exact primary names. The trimmed set is every character Unicode calls white space.
WITH e AS (SELECT first_name AS artist FROM current_items WHERE reason IS NULL),
f AS (
  SELECT artist,
         lower(trim(nfc_normalize(artist), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS folded
  FROM e
)
SELECT folded, list_sort(list_distinct(list(artist))) AS names, count(*) AS n_entries
FROM f
GROUP BY 1
HAVING count(DISTINCT artist) >= 2
