-- Per product stock of the newest staged batch on that batch's newest day.
WITH b AS (SELECT MAX(batch_id) AS batch_id FROM stg_factory_stock),
     s AS (SELECT MAX(as_of_datetime) AS d FROM stg_factory_stock WHERE batch_id = (SELECT batch_id FROM b))
SELECT (SELECT d FROM s) AS snapshot_date, product_id, SUM(on_hand_qty)::BIGINT AS on_hand_qty,
       (SELECT batch_id FROM b) AS batch_id
FROM stg_factory_stock
WHERE batch_id = (SELECT batch_id FROM b) AND as_of_datetime = (SELECT d FROM s) AND product_id IS NOT NULL
GROUP BY product_id
