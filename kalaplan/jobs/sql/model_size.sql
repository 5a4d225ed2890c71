-- Size of the allocation problem on the 2025-03-10 grid with all six rules.
{planning_grid}
SELECT COUNT(DISTINCT distributor_id) AS distributors, COUNT(DISTINCT product_id) AS products,
       COUNT(*) AS pairs, COUNT(*) FILTER (WHERE NOT has_delivery_last_6m) AS ineligible,
       COUNT(*) + 3 * COUNT(*) + COUNT(DISTINCT product_id) AS variables,
       3 * COUNT(*) + COUNT(DISTINCT product_id) AS slacks,
       COUNT(*) FILTER (WHERE NOT has_delivery_last_6m) + 3 * COUNT(*) + 2 * COUNT(DISTINCT product_id) AS constraints
FROM grid
