-- A product's cost at 500 evenly spaced totals of shipment.
{planning_grid},
     {exact_plan},
     explained AS (SELECT product_id, ANY_VALUE(factory_supply) AS factory_supply, ANY_VALUE(target_units) AS target_units,
                          ANY_VALUE(remaining) AS remaining, 1.5 * ANY_VALUE(remaining) AS target_coverage,
                          SUM(1.5 * coverage_demand) AS demand_coverage, SUM(distributor_inventory) AS stock,
                          SUM(quantity) AS shipped FROM plan GROUP BY product_id)
SELECT product_id, i::INTEGER AS step, level, level + stock AS coverage,
       level + 1000 * GREATEST(level - factory_supply, 0) + 2 * GREATEST(target_coverage - level - stock, 0) AS cost
FROM (SELECT *, GREATEST(factory_supply, 1.2 * target_coverage, 1.5 * shipped, 100) * i / 499 AS level
      FROM explained, range(0, 500) t(i))
