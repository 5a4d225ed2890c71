-- Targets of Jalali 1403-12 per product (snapshot date 2025-03-10).
SELECT DATE '2025-03-10' AS snapshot_date, product_id, year, month, SUM(target_quantity)::BIGINT AS target_quantity
FROM src_targets
WHERE product_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND target_quantity IS NOT NULL
  AND year = 1403 AND month = 12
GROUP BY product_id, year, month
