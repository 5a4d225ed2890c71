-- Smoothing band and the exact plan's deviations per pair (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan}
SELECT distributor_id, product_id, lower, upper, GREATEST(lower - quantity, 0) AS slack_low, GREATEST(quantity - upper, 0) AS slack_high FROM plan
