-- Usable distributor stock lines: on hand (Arabic yeh spelling) or in transit, trailing spaces ignored.
SELECT distributor_id, center_id, product_id, product_batch_no, as_of_datetime, on_hand_qty
FROM src_distributor_stock
WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND on_hand_qty <> 0
  AND regexp_replace(status, '\s+$', '') IN ('موجودي', 'در راه')
