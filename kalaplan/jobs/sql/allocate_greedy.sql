-- Greedy split of all supply among eligible pairs by shortfall (planning grid of 2025-03-10, default settings: ratios 1.5, window 3,
-- bounds 0.9 and 1.2, weights demand 1, target 2, smoothing 1, shipment 1).
{planning_grid},
     {exact_plan},
     gw AS (SELECT *, SUM(CASE WHEN has_delivery_last_6m THEN 1 ELSE 0 END) OVER (PARTITION BY product_id) AS n,
                   SUM(CASE WHEN has_delivery_last_6m THEN coverage_demand ELSE 0 END) OVER (PARTITION BY product_id) AS dt
            FROM m),
     gs AS (SELECT *, CASE WHEN dt > 0 THEN coverage_demand / dt WHEN n > 0 THEN 1.0 / n END AS share FROM gw),
     gn AS (SELECT *, GREATEST(1.5 * remaining * share - distributor_inventory, 0) AS gneed FROM gs),
     gt AS (SELECT *, SUM(CASE WHEN has_delivery_last_6m THEN gneed ELSE 0 END) OVER (PARTITION BY product_id) AS nt FROM gn),
     greedy AS (SELECT *, CASE WHEN NOT has_delivery_last_6m OR factory_supply <= 0 OR n = 0 THEN 0.0
                               WHEN nt > 0 THEN factory_supply * gneed / nt ELSE factory_supply * share END AS gq FROM gt)
SELECT distributor_id, product_id, gq AS quantity FROM greedy
