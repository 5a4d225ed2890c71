-- Minimum-cost shipment per pair, filling the cheapest marginal units first (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT distributor_id, product_id, quantity, CASE WHEN factory_supply < 0 THEN 'Infeasible' ELSE 'Optimal' END AS status FROM plan
