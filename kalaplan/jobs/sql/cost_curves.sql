-- Cost of each eligible pair of the exact plan at 500 evenly spaced shipment levels.
{planning_grid},
     {exact_plan},
     ends AS (SELECT *, GREATEST(factory_supply, 1.5 * 1.5 * coverage_demand, 1.5 * upper, 1.5 * quantity, 100.0) AS e
              FROM plan WHERE has_delivery_last_6m),
     lv AS (SELECT distributor_id, product_id, need, lower, upper, i::INTEGER AS step, e * i / 499 AS level
            FROM ends, range(0, 500) t(i))
SELECT distributor_id, product_id, step, level,
       1.0 * level + 1.0 * GREATEST(need - level, 0) + 1.0 * (GREATEST(lower - level, 0) + GREATEST(level - upper, 0)) AS cost,
       GREATEST(need - level, 0) AS demand_slack
FROM lv
