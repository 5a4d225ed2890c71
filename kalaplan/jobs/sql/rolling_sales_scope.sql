-- Sales lines from 2024-09-01 through 2025-03-10.
SELECT distributor_id, center_id, product_id, as_of_datetime, sales_qty
FROM src_sales WHERE as_of_datetime BETWEEN DATE '2024-09-01' AND DATE '2025-03-10'
