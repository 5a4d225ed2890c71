-- Exact plan with only the supply, history, demand-coverage (weight 2) and shipment rules,
-- plus a penalty 0.5 * (x - 200)+ per pair.
{planning_grid},
     m AS (SELECT *, 1.5 * coverage_demand - distributor_inventory AS need,
                  1.2 * delivery_ma_6 AS upper,
                  CASE WHEN coverage_demand > 0 OR remaining > 0 THEN 0.9 * delivery_ma_6 ELSE 0.0 END AS lower,
                  1.5 * remaining - stock_total AS target_need
           FROM (SELECT *, GREATEST(target_units - SUM(sales_mtd) OVER (PARTITION BY product_id), 0) AS remaining,
                        SUM(distributor_inventory) OVER (PARTITION BY product_id) AS stock_total FROM grid)),
     act AS (SELECT product_id, distributor_id, need, lower, upper, factory_supply AS s, GREATEST(target_need, 0) AS gp,
                    list_sort(list_distinct([0.0, factory_supply, LEAST(GREATEST(need, 0), factory_supply),
                                             LEAST(200.0, factory_supply)])) AS bp
             FROM m WHERE has_delivery_last_6m AND factory_supply > 0),
     seg AS (SELECT product_id, distributor_id, s, gp, bp[i] AS lo, bp[i + 1] - bp[i] AS len,
                    1.0 - 2.0 * (CASE WHEN bp[i] < need THEN 1 ELSE 0 END)
                        + 0.5 * (CASE WHEN bp[i] >= 200.0 THEN 1 ELSE 0 END) AS slope
             FROM act, range(1, len(bp)) t(i)),
     took AS (SELECT product_id, distributor_id,
                     LEAST(GREATEST(CASE WHEN slope < 0 THEN s ELSE 0 END
                                    - COALESCE(SUM(len) OVER (PARTITION BY product_id ORDER BY slope, distributor_id, lo
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0), len) AS take
              FROM seg),
     xs AS (SELECT product_id, distributor_id, SUM(take) AS x FROM took GROUP BY product_id, distributor_id),
     plan AS (SELECT m.*, COALESCE(xs.x, 0.0) AS quantity FROM m LEFT JOIN xs USING (product_id, distributor_id))
SELECT distributor_id, product_id, quantity FROM plan
