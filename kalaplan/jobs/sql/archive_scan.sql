-- Workbooks of the archive with the factory part of their names.
SELECT member_path, file_name, size_bytes,
       CASE WHEN regexp_matches(file_name, '^[^-]*-[^-]*-') AND length(trim(regexp_extract(file_name, '^[^-]*-([^-]*)-', 1))) > 0
            THEN trim(regexp_extract(file_name, '^[^-]*-([^-]*)-', 1)) END AS factory
FROM archive_members
WHERE lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')
