-- The exact plan where products whose id ends in 1 have no smoothing, in 2 a coverage ratio of 1.2, and in 3 may
-- only go to distributors with an even id.
{planning_grid},
     m AS (SELECT *, (CASE WHEN product_id % 10 = 2 THEN 1.2 ELSE 1.5 END) * coverage_demand - distributor_inventory AS need,
                  CASE WHEN product_id % 10 = 1 THEN 0 ELSE 1 END AS smoothing, 1.2 * delivery_ma_6 AS upper,
                  CASE WHEN coverage_demand > 0 OR remaining > 0 THEN 0.9 * delivery_ma_6 ELSE 0.0 END AS lower,
                  1.5 * remaining - stock_total AS target_need
           FROM (SELECT *, GREATEST(target_units - SUM(sales_mtd) OVER (PARTITION BY product_id), 0) AS remaining,
                        SUM(distributor_inventory) OVER (PARTITION BY product_id) AS stock_total FROM grid)),
     act AS (SELECT *, factory_supply AS s,
                    list_sort(list_distinct(list_transform([0.0, factory_supply, need, lower, upper],
                                                           lambda v: LEAST(GREATEST(v, 0), factory_supply)))) AS bp
             FROM m WHERE has_delivery_last_6m AND factory_supply > 0 AND (product_id % 10 <> 3 OR distributor_id % 2 = 0)),
     seg AS (SELECT *, bp[i] AS lo, bp[i + 1] - bp[i] AS len,
                    1 - (bp[i] < need)::INTEGER + smoothing * ((bp[i] >= upper)::INTEGER - (bp[i] < lower)::INTEGER) AS slope
             FROM act, range(1, len(bp)) t(i)),
     took AS (SELECT *, COALESCE(SUM(len) OVER (PARTITION BY product_id ORDER BY slope, distributor_id, lo
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier FROM seg),
     xs AS (SELECT product_id, distributor_id,
                   SUM(LEAST(len, GREATEST(0, CASE WHEN slope < 0 THEN s WHEN slope < 2 THEN LEAST(s, GREATEST(target_need, 0))
                                                   ELSE 0 END - earlier))) AS x
            FROM took GROUP BY product_id, distributor_id)
SELECT distributor_id, product_id, COALESCE(x, 0.0) AS quantity,
       CASE WHEN factory_supply < 0 THEN 'Infeasible' ELSE 'Optimal' END AS status,
       CASE product_id % 10 WHEN 1 THEN 'no_smoothing' WHEN 2 THEN 'coverage_ratio' WHEN 3 THEN 'whitelist' END AS exception
FROM m LEFT JOIN xs USING (product_id, distributor_id)
