-- Targets per (product, year, month) for Jalali year 1403 (the year of 2025-03-10).
SELECT product_id, year, month, SUM(target_quantity)::BIGINT AS target_quantity
FROM src_targets
WHERE product_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND target_quantity IS NOT NULL
  AND year = 1403
GROUP BY product_id, year, month
