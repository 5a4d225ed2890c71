-- Unmet demand per pair for windows 3 and 6 at 2025-03-10: (MA - MTD)+, a missing average as 0.
WITH ma AS (
WITH filled AS (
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
),
w AS (SELECT *,
  SUM(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS s3,
  COUNT(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS c3,
  SUM(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS s6,
  COUNT(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS c6
  FROM filled)
SELECT product_id, distributor_id, month_start, monthly_sales,
  CASE WHEN c3 > 0 THEN ((CASE WHEN s3 < 0 THEN -1 ELSE 1 END) * ((abs(s3)::HUGEINT * 20000 + c3) // (2 * c3)))::DECIMAL(18,0) * 0.0001 END::DECIMAL(18,4) AS sales_ma_3,
  CASE WHEN c6 > 0 THEN ((CASE WHEN s6 < 0 THEN -1 ELSE 1 END) * ((abs(s6)::HUGEINT * 20000 + c6) // (2 * c6)))::DECIMAL(18,0) * 0.0001 END::DECIMAL(18,4) AS sales_ma_6
FROM w
)
SELECT product_id, distributor_id,
  GREATEST(COALESCE(sales_ma_3, 0) - monthly_sales, 0)::DECIMAL(19,4) AS demand_3,
  GREATEST(COALESCE(sales_ma_6, 0) - monthly_sales, 0)::DECIMAL(19,4) AS demand_6
FROM ma WHERE month_start = DATE '2025-02-19'
