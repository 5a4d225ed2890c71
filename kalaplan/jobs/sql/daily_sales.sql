-- Daily net sales per (distributor, product, day) over the full history.
SELECT distributor_id, product_id, as_of_datetime, SUM(sales_qty)::BIGINT AS sales_qty
FROM src_sales
WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0
GROUP BY distributor_id, product_id, as_of_datetime
