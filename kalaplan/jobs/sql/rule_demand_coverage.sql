-- Demand-coverage need and the exact plan's shortfall per pair (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT distributor_id, product_id, need, GREATEST(need - quantity, 0) AS slack FROM plan
