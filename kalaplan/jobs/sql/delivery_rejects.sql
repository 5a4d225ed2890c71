-- Delivery rows left out of the snapshot, per file and first failing reason.
WITH typed AS (SELECT source_file, row_no, COALESCE(product_name, '') AS product_name, COALESCE(distributor_name, '') AS distributor_name, COALESCE(receipt_status, '') AS receipt_status, CASE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND abs(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE) < 3000000 THEN (DATE '1899-12-30' + trunc(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE)::INTEGER)::DATE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '\d{4}[-/]\d{1,2}[-/]\d{1,2}') AND year(try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')) >= 1700 THEN try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')::DATE END AS delivery_date, CASE WHEN regexp_full_match(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND abs(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')::DOUBLE) < 3000000 THEN (DATE '1899-12-30' + trunc(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')::DOUBLE)::INTEGER)::DATE WHEN regexp_full_match(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '\d{4}[-/]\d{1,2}[-/]\d{1,2}') AND year(try_strptime(replace(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')) >= 1700 THEN try_strptime(replace(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')::DATE END AS expiry_date, CASE WHEN regexp_full_match(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g')::DOUBLE)::BIGINT END AS delivered_quantity, CASE WHEN regexp_full_match(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g')::DOUBLE)::BIGINT END::INTEGER AS days_between_delivery_release, CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?\d{1,9}') THEN regexp_replace(month, '^\s+|\s+$', '', 'g')::INTEGER END AS month, (COALESCE(length(regexp_replace(drug_code, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(distributor_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(batch_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_up, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_down, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(request_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(month, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_letter_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_details, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(receipt_status, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(release_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(routine_delivery_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(supply_chain_request_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(factory_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 0, TRUE)) AS blank FROM delivery_cells),
     p AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(product_id) AS product_id FROM dim_product WHERE title IS NOT NULL AND product_id IS NOT NULL GROUP BY 1 HAVING MIN(product_id) = MAX(product_id)),
     d AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(distributor_id) AS distributor_id FROM dim_distributor WHERE title IS NOT NULL AND distributor_id IS NOT NULL GROUP BY 1 HAVING MIN(distributor_id) = MAX(distributor_id)),
     r AS (SELECT t.source_file, CASE WHEN t.blank THEN 'blank'
                  WHEN NOT COALESCE(regexp_replace(t.receipt_status, '\s+$', '') = 'رسید شده', FALSE) THEN 'not_received'
                  WHEN t.month IS NULL THEN 'no_month'
                  WHEN t.delivered_quantity IS NULL OR t.delivered_quantity = 0 THEN 'bad_quantity'
                  WHEN p.product_id IS NULL THEN 'unmatched_product'
                  WHEN d.distributor_id IS NULL THEN 'unmatched_distributor' END AS reason
           FROM typed t LEFT JOIN p ON p.k = replace(regexp_replace(t.product_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی') LEFT JOIN d ON d.k = replace(regexp_replace(t.distributor_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی'))
SELECT source_file, reason, COUNT(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY source_file, reason
