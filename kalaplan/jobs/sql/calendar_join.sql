-- Jalali year, month, day, yyyymm and month start of each distinct sale date (33-year arithmetic cycle).
WITH d AS (SELECT DISTINCT as_of_datetime FROM src_sales WHERE as_of_datetime IS NOT NULL),
     n AS (SELECT as_of_datetime, (as_of_datetime - DATE '1970-01-01') + 492268 AS n FROM d),
     y AS (SELECT as_of_datetime, n, 1 + (33 * n + 3) // 12053 AS y FROM n),
     k AS (SELECT as_of_datetime, y, n - 365 * (y - 1) - (8 * y + 21) // 33 AS k FROM y),
     m AS (SELECT as_of_datetime, y, k, CASE WHEN k < 216 THEN k // 31 ELSE (k - 6) // 30 END AS m0 FROM k),
     j AS (SELECT as_of_datetime, y::INTEGER AS jalali_year, (m0 + 1)::INTEGER AS jalali_month,
                  (CASE WHEN k < 216 THEN k - 31 * m0 ELSE k - 6 - 30 * m0 END + 1)::INTEGER AS jalali_day
           FROM m)
SELECT as_of_datetime, jalali_year, jalali_month, jalali_day, (jalali_year * 100 + jalali_month)::INTEGER AS jalali_yyyymm,
       (as_of_datetime - (jalali_day - 1)::INTEGER)::DATE AS month_start
FROM j
