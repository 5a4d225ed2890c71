-- Per grid pair (2025-03-10): shipping is allowed only after a delivery in the last six Jalali months.
{planning_grid}
SELECT distributor_id, product_id, has_delivery_last_6m AS eligible FROM grid
