-- Exported files against labels: labelled, unlabelled files and labels with no file.
WITH f AS (SELECT path AS source_name, count(*) AS n FROM artist_lines GROUP BY 1)
SELECT coalesce(f.source_name, l.source_name) AS source_name, l.playlist_id,
       coalesce(f.n, 0) AS n_lines,
       CASE WHEN f.n IS NULL THEN 'missing_file' WHEN l.playlist_id IS NULL THEN 'unlabelled'
            ELSE 'labelled' END AS status
FROM f FULL JOIN source_labels l ON l.source_name = f.source_name
