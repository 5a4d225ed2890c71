-- Settings of each what-if scenario: defaults, then its preset, then explicit overrides, validated.
WITH p(preset, cr, tcr, w, lo, up, wd, wt, ws, wsh) AS (VALUES
       ('default', 1.5, 1.5, 3, 0.9, 1.2, 1.0, 2.0, 1.0, 1.0),
       ('focus_targets', 1.5, 1.5, 3, 0.9, 1.2, 1.0, 2.0, 1.0, 1.0),
       ('focus_demand', 1.5, 1.5, 3, 0.9, 1.2, 2.0, 1.0, 1.0, 1.0),
       ('high_coverage', 2.0, 2.0, 6, 0.9, 1.2, 1.0, 1.0, 1.0, 1.0)),
     r AS (SELECT o.scenario, o.preset, p.preset IS NOT NULL AS known,
                  COALESCE(o.coverage_ratio, p.cr, 1.5)::DOUBLE AS coverage_ratio,
                  COALESCE(o.target_coverage_ratio, p.tcr, 1.5)::DOUBLE AS target_coverage_ratio,
                  COALESCE(o.sales_window, p.w, 3)::INTEGER AS sales_window,
                  COALESCE(o.delivery_lower, p.lo, 0.9)::DOUBLE AS delivery_lower,
                  COALESCE(o.delivery_upper, p.up, 1.2)::DOUBLE AS delivery_upper,
                  COALESCE(o.weight_demand, p.wd, 1.0)::DOUBLE AS weight_demand,
                  COALESCE(o.weight_target_units, p.wt, 2.0)::DOUBLE AS weight_target_units,
                  COALESCE(o.weight_smoothing, p.ws, 1.0)::DOUBLE AS weight_smoothing,
                  COALESCE(o.weight_shipment, p.wsh, 1.0)::DOUBLE AS weight_shipment
           FROM scenario_overrides o LEFT JOIN p ON o.preset = p.preset),
     v AS (SELECT *, CASE WHEN preset IS NOT NULL AND NOT known THEN 'unknown preset: ' || preset
                          WHEN sales_window NOT IN (3, 6) THEN 'sales_window must be 3 or 6, got ' || sales_window
                          WHEN delivery_lower > delivery_upper THEN 'delivery_lower exceeds delivery_upper' END AS error
           FROM r)
SELECT scenario, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN coverage_ratio END AS coverage_ratio,
       CASE WHEN error IS NULL THEN target_coverage_ratio END AS target_coverage_ratio,
       CASE WHEN error IS NULL THEN sales_window END AS sales_window,
       CASE WHEN error IS NULL THEN delivery_lower END AS delivery_lower,
       CASE WHEN error IS NULL THEN delivery_upper END AS delivery_upper,
       CASE WHEN error IS NULL THEN weight_demand END AS weight_demand,
       CASE WHEN error IS NULL THEN weight_target_units END AS weight_target_units,
       CASE WHEN error IS NULL THEN weight_smoothing END AS weight_smoothing,
       CASE WHEN error IS NULL THEN weight_shipment END AS weight_shipment
FROM v
