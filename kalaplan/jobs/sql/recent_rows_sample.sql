-- The newest 100 factory stock rows.
SELECT factory_id, product_id, product_batch_no, as_of_datetime, on_hand_qty
FROM src_factory_stock
ORDER BY as_of_datetime DESC NULLS LAST, factory_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
         product_batch_no ASC NULLS FIRST, on_hand_qty ASC NULLS FIRST
LIMIT 100
