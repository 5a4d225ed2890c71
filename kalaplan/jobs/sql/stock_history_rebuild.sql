-- Daily factory stock per product, each factory, product, lot and day from the newest run that staged it.
WITH marks AS (SELECT batch_id, MAX(last) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
               FROM (SELECT batch_id, MAX(as_of_datetime) AS last FROM stg_factory_stock GROUP BY batch_id)),
     ranked AS (SELECT *, RANK() OVER (PARTITION BY factory_id, product_id, product_batch_no, as_of_datetime
                                       ORDER BY batch_id DESC) AS r
                FROM stg_factory_stock
                WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND as_of_datetime IS NOT NULL)
SELECT as_of_datetime, product_id, SUM(COALESCE(on_hand_qty, 0))::BIGINT AS on_hand_qty,
       SUM(CASE WHEN as_of_datetime <= mark THEN COALESCE(on_hand_qty, 0) ELSE 0 END)::BIGINT AS late_qty
FROM ranked JOIN marks USING (batch_id) WHERE r = 1
GROUP BY as_of_datetime, product_id
