-- Workbooks expected from loaded rows against those found in the archive listing.
WITH e AS (SELECT source_file AS file_name, COUNT(*) AS n FROM delivery_cells GROUP BY source_file),
     f AS (SELECT DISTINCT file_name FROM archive_members
           WHERE lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$'))
SELECT COALESCE(e.file_name, f.file_name) AS file_name,
       CASE WHEN e.file_name IS NOT NULL AND f.file_name IS NOT NULL THEN 'found'
            WHEN e.file_name IS NOT NULL THEN 'missing' ELSE 'unexpected' END AS state,
       COALESCE(e.n, 0) AS loaded_rows
FROM e FULL OUTER JOIN f ON e.file_name = f.file_name
