-- One row per day of the Jalali years from that of the first sale through that of the last.
WITH years AS (SELECT MIN(1 + (33 * ((as_of_datetime - DATE '1970-01-01') + 492268) + 3) // 12053) AS first,
                      MAX(1 + (33 * ((as_of_datetime - DATE '1970-01-01') + 492268) + 3) // 12053) AS last FROM src_sales),
     months AS (SELECT y AS jalali_year, m AS jalali_month,
                       DATE '1970-01-01' + (365 * (y - 1) + (8 * y + 21) // 33 - 492268
                                            + CASE WHEN m <= 7 THEN 31 * (m - 1) ELSE 186 + 30 * (m - 7) END)::INTEGER AS month_start,
                       CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR (8 * y + 29) % 33 < 8 THEN 30 ELSE 29 END AS days
                FROM years, range(first, last + 1) a(y), range(1, 13) b(m))
SELECT (month_start + (d - 1)::INTEGER)::DATE AS gregorian_date, jalali_year::INTEGER AS jalali_year,
       jalali_month::INTEGER AS jalali_month, d::INTEGER AS jalali_day,
       (100 * jalali_year + jalali_month)::INTEGER AS jalali_yyyymm, month_start::DATE AS month_start,
       (month_start + (days - 1)::INTEGER)::DATE AS month_end
FROM months, range(1, days + 1) c(d)
