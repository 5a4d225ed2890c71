-- Remaining target units of Jalali 1403-12 per product: target minus all distributors' month-to-date sales, floored at 0.
WITH t AS (SELECT product_id, SUM(target_quantity) AS target FROM src_targets
           WHERE product_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND target_quantity IS NOT NULL
             AND year = 1403 AND month = 12 GROUP BY product_id),
     m AS (SELECT product_id, distributor_id,
                  COALESCE(SUM(CASE WHEN as_of_datetime >= DATE '2025-02-19' THEN sales_qty END), 0) AS mtd
           FROM src_sales
           WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0
             AND as_of_datetime BETWEEN DATE '2024-09-01' AND DATE '2025-03-10'
           GROUP BY product_id, distributor_id),
     s AS (SELECT product_id, SUM(mtd) AS mtd_total FROM m GROUP BY product_id)
SELECT COALESCE(t.product_id, s.product_id) AS product_id, COALESCE(t.target, 0)::BIGINT AS target,
       COALESCE(s.mtd_total, 0)::BIGINT AS mtd_total,
       GREATEST(COALESCE(t.target, 0) - COALESCE(s.mtd_total, 0), 0)::BIGINT AS remaining
FROM t FULL OUTER JOIN s USING (product_id)
