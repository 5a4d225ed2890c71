-- Usable factory stock lines.
SELECT factory_id, product_id, product_batch_no, as_of_datetime, on_hand_qty
FROM src_factory_stock
WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND on_hand_qty <> 0
