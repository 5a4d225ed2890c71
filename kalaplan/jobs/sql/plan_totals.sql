-- Shipment totals of the exact plan overall, per product and per distributor (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT 'total' AS level, NULL::BIGINT AS product_id, NULL::BIGINT AS distributor_id, SUM(quantity) AS quantity, COUNT(*) FILTER (WHERE quantity > 0) AS shipments FROM plan UNION ALL SELECT 'product', product_id, NULL, SUM(quantity), COUNT(*) FILTER (WHERE quantity > 0) FROM plan GROUP BY product_id UNION ALL SELECT 'distributor', NULL, distributor_id, SUM(quantity), COUNT(*) FILTER (WHERE quantity > 0) FROM plan GROUP BY distributor_id
