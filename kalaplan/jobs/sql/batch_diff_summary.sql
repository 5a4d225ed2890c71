-- Summary of the per-lot differences between the second largest (A) and largest (B) staged batch.
WITH ids AS (SELECT DISTINCT batch_id FROM stg_factory_stock WHERE batch_id IS NOT NULL),
     ab AS (SELECT (SELECT batch_id FROM ids ORDER BY batch_id DESC LIMIT 1 OFFSET 1) AS a,
                   (SELECT MAX(batch_id) FROM ids) AS b),
     k AS (SELECT * FROM stg_factory_stock
           WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND product_batch_no IS NOT NULL),
     sa AS (SELECT factory_id, product_id, product_batch_no, COALESCE(MAX(on_hand_qty), 0) AS q
            FROM k WHERE batch_id = (SELECT a FROM ab) GROUP BY ALL),
     sb AS (SELECT factory_id, product_id, product_batch_no, COALESCE(MAX(on_hand_qty), 0) AS q
            FROM k WHERE batch_id = (SELECT b FROM ab) GROUP BY ALL),
     d AS (SELECT sa.q IS NOT NULL AND sb.q IS NULL AS only_a, sa.q IS NULL AND sb.q IS NOT NULL AS only_b,
                  COALESCE(sb.q, 0) - COALESCE(sa.q, 0) AS delta
           FROM sa FULL OUTER JOIN sb USING (factory_id, product_id, product_batch_no))
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE delta <> 0) AS changed, COUNT(*) FILTER (WHERE delta = 0) AS unchanged,
       COUNT(*) FILTER (WHERE only_a) AS only_a, COUNT(*) FILTER (WHERE only_b) AS only_b,
       MIN(delta)::BIGINT AS min_delta, MAX(delta)::BIGINT AS max_delta, MAX(abs(delta))::BIGINT AS max_abs_delta,
       AVG(abs(delta)::DOUBLE) FILTER (WHERE delta <> 0) AS mean_abs_change,
       COUNT(*) FILTER (WHERE delta > 0) AS gains, COUNT(*) FILTER (WHERE delta < 0) AS losses
FROM d
