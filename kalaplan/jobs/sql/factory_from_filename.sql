-- Factory part (between the first two hyphens, trimmed) of every archive and delivery file name.
WITH n AS (SELECT file_name FROM archive_members WHERE file_name IS NOT NULL
           UNION SELECT source_file FROM delivery_cells WHERE source_file IS NOT NULL),
     f AS (SELECT file_name, regexp_matches(file_name, '^[^-]*-[^-]*-') AS two,
                  regexp_replace(regexp_extract(file_name, '^[^-]*-([^-]*)-', 1), '^\s+|\s+$', '', 'g') AS part FROM n)
SELECT file_name, CASE WHEN two AND length(part) > 0 THEN part END AS factory FROM f
