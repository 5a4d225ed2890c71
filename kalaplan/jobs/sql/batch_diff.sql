-- Per (factory, product, lot) max staged quantity in the second largest (A) and largest (B) batch.
WITH ids AS (SELECT DISTINCT batch_id FROM stg_factory_stock WHERE batch_id IS NOT NULL),
     ab AS (SELECT (SELECT batch_id FROM ids ORDER BY batch_id DESC LIMIT 1 OFFSET 1) AS a,
                   (SELECT MAX(batch_id) FROM ids) AS b),
     k AS (SELECT * FROM stg_factory_stock
           WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND product_batch_no IS NOT NULL),
     sa AS (SELECT factory_id, product_id, product_batch_no, COALESCE(MAX(on_hand_qty), 0) AS q
            FROM k WHERE batch_id = (SELECT a FROM ab) GROUP BY ALL),
     sb AS (SELECT factory_id, product_id, product_batch_no, COALESCE(MAX(on_hand_qty), 0) AS q
            FROM k WHERE batch_id = (SELECT b FROM ab) GROUP BY ALL)
SELECT COALESCE(sa.factory_id, sb.factory_id) AS factory_id, COALESCE(sa.product_id, sb.product_id) AS product_id,
       COALESCE(sa.product_batch_no, sb.product_batch_no) AS product_batch_no,
       COALESCE(sa.q, 0)::BIGINT AS qty_a, COALESCE(sb.q, 0)::BIGINT AS qty_b,
       (COALESCE(sb.q, 0) - COALESCE(sa.q, 0))::BIGINT AS delta
FROM sa FULL OUTER JOIN sb USING (factory_id, product_id, product_batch_no)
