-- Date scope of each load mode for a new batch, with the factory stock rows inside it.
WITH m AS (SELECT MAX(as_of_datetime) AS mark FROM stg_factory_stock),
     s(mode, since_date, until_date) AS (
       SELECT 'full', NULL::DATE, NULL::DATE
       UNION ALL SELECT 'single_date', DATE '2025-03-10', DATE '2025-03-10'
       UNION ALL SELECT 'incremental', (SELECT mark FROM m) + 1, NULL::DATE)
SELECT s.mode, s.since_date, s.until_date,
       (SELECT COUNT(*) FROM src_factory_stock f
        WHERE (s.since_date IS NULL OR f.as_of_datetime >= s.since_date)
          AND (s.until_date IS NULL OR f.as_of_datetime <= s.until_date)) AS rows_in_scope
FROM s
