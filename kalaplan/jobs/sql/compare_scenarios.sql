-- Exact plan metrics of every what-if scenario on the 2025-03-10 grid; invalid scenarios carry their error.
{planning_grid},
     presets(preset, cr, tcr, w, lo, up, wd, wt, ws, wsh) AS (VALUES
       ('default', 1.5, 1.5, 3, 0.9, 1.2, 1.0, 2.0, 1.0, 1.0),
       ('focus_targets', 1.5, 1.5, 3, 0.9, 1.2, 1.0, 2.0, 1.0, 1.0),
       ('focus_demand', 1.5, 1.5, 3, 0.9, 1.2, 2.0, 1.0, 1.0, 1.0),
       ('high_coverage', 2.0, 2.0, 6, 0.9, 1.2, 1.0, 1.0, 1.0, 1.0)),
     r AS (SELECT o.scenario, o.preset, pr.preset IS NOT NULL AS known,
                  COALESCE(o.coverage_ratio, pr.cr, 1.5)::DOUBLE AS coverage_ratio,
                  COALESCE(o.target_coverage_ratio, pr.tcr, 1.5)::DOUBLE AS target_coverage_ratio,
                  COALESCE(o.sales_window, pr.w, 3)::INTEGER AS sales_window,
                  COALESCE(o.delivery_lower, pr.lo, 0.9)::DOUBLE AS delivery_lower,
                  COALESCE(o.delivery_upper, pr.up, 1.2)::DOUBLE AS delivery_upper,
                  COALESCE(o.weight_demand, pr.wd, 1.0)::DOUBLE AS weight_demand,
                  COALESCE(o.weight_target_units, pr.wt, 2.0)::DOUBLE AS weight_target_units,
                  COALESCE(o.weight_smoothing, pr.ws, 1.0)::DOUBLE AS weight_smoothing,
                  COALESCE(o.weight_shipment, pr.wsh, 1.0)::DOUBLE AS weight_shipment
           FROM scenario_overrides o LEFT JOIN presets pr ON o.preset = pr.preset),
     v AS (SELECT *, CASE WHEN preset IS NOT NULL AND NOT known THEN 'unknown preset: ' || preset
                          WHEN sales_window NOT IN (3, 6) THEN 'sales_window must be 3 or 6, got ' || sales_window
                          WHEN delivery_lower > delivery_upper THEN 'delivery_lower exceeds delivery_upper' END AS error
           FROM r),
     settings AS (SELECT scenario, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN coverage_ratio END AS coverage_ratio,
       CASE WHEN error IS NULL THEN target_coverage_ratio END AS target_coverage_ratio,
       CASE WHEN error IS NULL THEN sales_window END AS sales_window,
       CASE WHEN error IS NULL THEN delivery_lower END AS delivery_lower,
       CASE WHEN error IS NULL THEN delivery_upper END AS delivery_upper,
       CASE WHEN error IS NULL THEN weight_demand END AS weight_demand,
       CASE WHEN error IS NULL THEN weight_target_units END AS weight_target_units,
       CASE WHEN error IS NULL THEN weight_smoothing END AS weight_smoothing,
       CASE WHEN error IS NULL THEN weight_shipment END AS weight_shipment
FROM v),
     g2 AS (SELECT s.scenario, s.coverage_ratio AS cr, s.target_coverage_ratio AS tcr, s.delivery_lower AS lo,
                   s.delivery_upper AS up, s.weight_demand AS wd, s.weight_target_units AS wt,
                   s.weight_smoothing AS ws, s.weight_shipment AS wsh, g.*,
                   GREATEST(CASE WHEN s.sales_window = 3 THEN g.sales_ma_3 ELSE g.sales_ma_6 END - g.sales_mtd, 0) AS cd
            FROM grid g CROSS JOIN settings s WHERE s.valid),
     m AS (SELECT *, cr * cd - distributor_inventory AS need, up * delivery_ma_6 AS upper,
                  CASE WHEN cd > 0 OR remaining > 0 THEN lo * delivery_ma_6 ELSE 0.0 END AS lower,
                  tcr * remaining - stock_total AS target_need
           FROM (SELECT *, GREATEST(target_units - SUM(sales_mtd) OVER (PARTITION BY scenario, product_id), 0) AS remaining,
                        SUM(distributor_inventory) OVER (PARTITION BY scenario, product_id) AS stock_total FROM g2)),
     act AS (SELECT scenario, product_id, distributor_id, need, lower, upper, wd, wt, ws, wsh, factory_supply AS s,
                    GREATEST(target_need, 0) AS gp,
                    list_sort(list_distinct([0.0, factory_supply, LEAST(GREATEST(need, 0), factory_supply),
                                             LEAST(GREATEST(lower, 0), factory_supply),
                                             LEAST(GREATEST(upper, 0), factory_supply)])) AS bp
             FROM m WHERE has_delivery_last_6m AND factory_supply > 0),
     seg AS (SELECT scenario, product_id, distributor_id, s, gp, wt, bp[i] AS lo, bp[i + 1] - bp[i] AS len,
                    wsh - wd * (CASE WHEN bp[i] < need THEN 1 ELSE 0 END) - ws * (CASE WHEN bp[i] < lower THEN 1 ELSE 0 END)
                        + ws * (CASE WHEN bp[i] >= upper THEN 1 ELSE 0 END) AS slope
             FROM act, range(1, len(bp)) t(i)),
     took AS (SELECT scenario, product_id, distributor_id,
                     LEAST(GREATEST(CASE WHEN slope < 0 THEN s WHEN slope < wt THEN LEAST(s, gp) ELSE 0 END
                                    - COALESCE(SUM(len) OVER (PARTITION BY scenario, product_id ORDER BY slope, distributor_id, lo
                                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0), len) AS take
              FROM seg),
     xs AS (SELECT scenario, product_id, distributor_id, SUM(take) AS x FROM took GROUP BY ALL),
     plan AS (SELECT m.*, COALESCE(xs.x, 0.0) AS quantity FROM m LEFT JOIN xs USING (scenario, product_id, distributor_id)),
     pp AS (SELECT scenario, product_id, MAX(wsh) AS wsh, MAX(wd) AS wd, MAX(wt) AS wt, MAX(ws) AS ws,
                   MAX(factory_supply) AS supply, SUM(quantity) AS shipped,
                   SUM(GREATEST(need - quantity, 0)) AS slack_coverage,
                   GREATEST(MAX(target_need) - SUM(quantity), 0) AS slack_units,
                   SUM(GREATEST(lower - quantity, 0)) AS slack_delivery_low,
                   SUM(GREATEST(quantity - upper, 0)) AS slack_delivery_high
            FROM plan GROUP BY scenario, product_id),
     ps AS (SELECT scenario, SUM(wsh * shipped + wd * slack_coverage + wt * slack_units
                                 + ws * (slack_delivery_low + slack_delivery_high)) AS objective_value,
                   SUM(shipped) AS total_delivery, SUM(slack_coverage) AS slack_coverage, SUM(slack_units) AS slack_units,
                   SUM(slack_delivery_low) AS slack_delivery_low, SUM(slack_delivery_high) AS slack_delivery_high,
                   MAX(CASE WHEN supply < 0 THEN 1 ELSE 0 END) AS inf
            FROM pp GROUP BY scenario)
SELECT s.scenario, CASE WHEN NOT s.valid THEN 'Error' WHEN ps.inf = 1 THEN 'Infeasible' ELSE 'Optimal' END AS status,
       ps.objective_value, ps.total_delivery, ps.slack_coverage, ps.slack_units, ps.slack_delivery_low,
       ps.slack_delivery_high, s.error
FROM settings s LEFT JOIN ps USING (scenario)
