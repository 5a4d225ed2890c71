-- Rows in and non-blank rows kept per delivery file.
SELECT source_file, COUNT(*) AS rows_in, COUNT(*) FILTER (WHERE NOT (COALESCE(length(regexp_replace(drug_code, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(distributor_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(batch_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_up, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_down, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(request_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(month, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_letter_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_details, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(receipt_status, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(release_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(routine_delivery_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(supply_chain_request_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(factory_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 0, TRUE))) AS rows_kept
FROM delivery_cells GROUP BY source_file
