-- Per product, supply, target and demand coverage beside stock and the exact plan's shipments.
{planning_grid},
     {exact_plan},
     explained AS (SELECT product_id, ANY_VALUE(factory_supply) AS factory_supply, ANY_VALUE(target_units) AS target_units,
                          ANY_VALUE(remaining) AS remaining, 1.5 * ANY_VALUE(remaining) AS target_coverage,
                          SUM(1.5 * coverage_demand) AS demand_coverage, SUM(distributor_inventory) AS stock,
                          SUM(quantity) AS shipped FROM plan GROUP BY product_id)
SELECT *, shipped + stock AS coverage, GREATEST(target_coverage - shipped - stock, 0) AS target_slack FROM explained
