-- Month-to-date sales (from 2025-02-19, Jalali 1403-12-01, through 2025-03-10) per pair with kept sales in the window.
SELECT product_id, distributor_id,
       COALESCE(SUM(CASE WHEN as_of_datetime >= DATE '2025-02-19' THEN sales_qty END), 0)::BIGINT AS sales_mtd
FROM src_sales
WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0
  AND as_of_datetime BETWEEN DATE '2024-09-01' AND DATE '2025-03-10'
GROUP BY product_id, distributor_id
