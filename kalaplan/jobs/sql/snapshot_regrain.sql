-- Staged factory stock coarsened to (date, product).
SELECT as_of_datetime, product_id, SUM(on_hand_qty)::BIGINT AS on_hand_qty, MAX(batch_id) AS batch_id,
       MIN(ingested_at) AS created_at
FROM stg_factory_stock WHERE product_id IS NOT NULL
GROUP BY as_of_datetime, product_id
