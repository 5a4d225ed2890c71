-- Sales per (product, distributor, Jalali month) over the full history.
WITH k AS (SELECT product_id, distributor_id, as_of_datetime, sales_qty FROM src_sales
           WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0),
     n AS (SELECT *, (as_of_datetime - DATE '1970-01-01') + 492268 AS n FROM k),
     y AS (SELECT *, 1 + (33 * n + 3) // 12053 AS y FROM n),
     kk AS (SELECT *, n - 365 * (y - 1) - (8 * y + 21) // 33 AS kd FROM y),
     m AS (SELECT *, CASE WHEN kd < 216 THEN kd // 31 ELSE (kd - 6) // 30 END AS m0 FROM kk),
     j AS (SELECT *, (CASE WHEN kd < 216 THEN kd - 31 * m0 ELSE kd - 6 - 30 * m0 END + 1) AS jd FROM m)
SELECT product_id, distributor_id, (as_of_datetime - (jd - 1)::INTEGER)::DATE AS month_start, y::INTEGER AS jalali_year,
       (m0 + 1)::INTEGER AS jalali_month, SUM(sales_qty)::BIGINT AS monthly_sales
FROM j GROUP BY product_id, distributor_id, month_start, jalali_year, jalali_month
