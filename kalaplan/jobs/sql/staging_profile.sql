-- Per batch and overall profile of factory stock staging.
SELECT batch_id, COUNT(*) AS rows, MIN(ingested_at) AS first_ingested, MAX(ingested_at) AS last_ingested,
       MIN(as_of_datetime) AS first_date, MAX(as_of_datetime) AS last_date,
       COUNT(*) FILTER (WHERE factory_id IS NULL) AS null_factory,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS null_product,
       COUNT(*) FILTER (WHERE on_hand_qty < 0) AS negative_qty
FROM stg_factory_stock GROUP BY GROUPING SETS ((batch_id), ())
