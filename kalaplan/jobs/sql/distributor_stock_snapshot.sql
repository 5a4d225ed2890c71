-- Distributor stock per (product, distributor) on 2025-03-10.
SELECT DATE '2025-03-10' AS snapshot_date, product_id, distributor_id, SUM(on_hand_qty)::BIGINT AS on_hand_qty
FROM src_distributor_stock
WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND on_hand_qty <> 0
  AND regexp_replace(status, '\s+$', '') IN ('موجودي', 'در راه')
  AND as_of_datetime = DATE '2025-03-10'
GROUP BY product_id, distributor_id
