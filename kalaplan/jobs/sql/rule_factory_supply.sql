-- Factory supply cap and whether the exact plan respects it, per product (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT product_id, MAX(factory_supply) AS supply, SUM(quantity) AS shipped, MAX(factory_supply) >= 0 AND SUM(quantity) <= MAX(factory_supply) + 1e-6 AS holds FROM plan GROUP BY product_id
