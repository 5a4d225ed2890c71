-- Distributors and products named by the planning snapshots of 2025-03-10.
{planning_grid}
SELECT 'distributor' AS kind, distributor_id AS id FROM dists
UNION ALL SELECT 'product', product_id FROM prods
