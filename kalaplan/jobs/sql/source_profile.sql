-- Rows per day of factory stock since 2025-02-01, with the totals on every row.
WITH r AS (SELECT * FROM src_factory_stock WHERE as_of_datetime >= DATE '2025-02-01'),
     d AS (SELECT as_of_datetime, COUNT(*) AS rows FROM r GROUP BY as_of_datetime)
SELECT as_of_datetime, rows, (SELECT COUNT(*) FROM r) AS total_rows, (SELECT MIN(as_of_datetime) FROM r) AS first_date,
       (SELECT MAX(as_of_datetime) FROM r) AS last_date, (SELECT COUNT(DISTINCT as_of_datetime) FROM r) AS distinct_dates
FROM d
