-- Monthly sales of the window 2024-09-01..2025-03-10 plus a zero row at 2025-02-19 for pairs without one.
WITH k AS (SELECT product_id, distributor_id, as_of_datetime, sales_qty FROM src_sales
           WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0
             AND as_of_datetime BETWEEN DATE '2024-09-01' AND DATE '2025-03-10'),
     n AS (SELECT *, (as_of_datetime - DATE '1970-01-01') + 492268 AS n FROM k),
     y AS (SELECT *, 1 + (33 * n + 3) // 12053 AS y FROM n),
     kk AS (SELECT *, n - 365 * (y - 1) - (8 * y + 21) // 33 AS kd FROM y),
     m AS (SELECT *, CASE WHEN kd < 216 THEN kd // 31 ELSE (kd - 6) // 30 END AS m0 FROM kk),
     j AS (SELECT *, (CASE WHEN kd < 216 THEN kd - 31 * m0 ELSE kd - 6 - 30 * m0 END + 1) AS jd FROM m),
     base AS (SELECT product_id, distributor_id, (as_of_datetime - (jd - 1)::INTEGER)::DATE AS month_start,
                     SUM(sales_qty)::BIGINT AS monthly_sales
              FROM j GROUP BY ALL)
SELECT * FROM base
UNION ALL
SELECT DISTINCT product_id, distributor_id, DATE '2025-02-19', 0::BIGINT FROM base b
WHERE NOT EXISTS (SELECT 1 FROM base c WHERE c.product_id = b.product_id AND c.distributor_id = b.distributor_id
                  AND c.month_start = DATE '2025-02-19')
