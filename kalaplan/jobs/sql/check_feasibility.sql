-- Violations of a plan shipping each pair its coverage demand (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT 'negative' AS kind, product_id, distributor_id, -coverage_demand AS amount FROM m WHERE coverage_demand < -1e-6 UNION ALL SELECT 'history', product_id, distributor_id, abs(coverage_demand) FROM m WHERE NOT has_delivery_last_6m AND abs(coverage_demand) > 1e-6 UNION ALL SELECT 'supply', product_id, NULL::BIGINT, SUM(coverage_demand) - MAX(factory_supply) FROM m GROUP BY product_id HAVING SUM(coverage_demand) > MAX(factory_supply) + 1e-6
