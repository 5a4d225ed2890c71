-- The exact plan with display names and planning inputs, numbers as text with two decimals.
{planning_grid},
     {exact_plan},
     named AS (SELECT plan.*, COALESCE(NULLIF(regexp_replace(d.title, '^\s+|\s+$', '', 'g'), ''), distributor_id::VARCHAR) AS distributor,
                      COALESCE(NULLIF(regexp_replace(p.title, '^\s+|\s+$', '', 'g'), ''), product_id::VARCHAR) AS product,
                      COALESCE(NULLIF(regexp_replace(p.title_en, '^\s+|\s+$', '', 'g'), ''), product_id::VARCHAR) AS product_en
               FROM plan LEFT JOIN dim_distributor d USING (distributor_id) LEFT JOIN dim_product p USING (product_id))
SELECT distributor, product,
       round_even(quantity::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS quantity,
       round_even(distributor_inventory::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS distributor_inventory,
       round_even(sales_ma_3::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS sales_ma_3,
       round_even(sales_ma_6::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS sales_ma_6,
       round_even(sales_mtd::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS sales_mtd,
       round_even(coverage_demand::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS coverage_demand,
       round_even(delivery_ma_6::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS delivery_ma_6,
       has_delivery_last_6m,
       round_even(target_units::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS target_units,
       round_even(factory_supply::DECIMAL(30,6), 2)::DECIMAL(30,2)::VARCHAR AS factory_supply
FROM named
