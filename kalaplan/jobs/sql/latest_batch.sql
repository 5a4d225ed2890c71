-- Profile of the largest staged batch.
SELECT batch_id, COUNT(*) AS rows, MIN(as_of_datetime) AS first_date, MAX(as_of_datetime) AS last_date,
       MAX(ingested_at) AS last_ingested, COUNT(DISTINCT product_id) AS distinct_products
FROM stg_factory_stock WHERE batch_id = (SELECT MAX(batch_id) FROM stg_factory_stock)
GROUP BY batch_id
