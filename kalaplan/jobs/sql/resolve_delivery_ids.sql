-- Delivery rows whose product and distributor names each match exactly one dimension title
-- (both trimmed, Arabic yeh read as Persian yeh).
WITH p AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(product_id) AS product_id FROM dim_product WHERE title IS NOT NULL AND product_id IS NOT NULL GROUP BY 1 HAVING MIN(product_id) = MAX(product_id)),
     d AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(distributor_id) AS distributor_id FROM dim_distributor WHERE title IS NOT NULL AND distributor_id IS NOT NULL GROUP BY 1 HAVING MIN(distributor_id) = MAX(distributor_id))
SELECT c.source_file, c.row_no, p.product_id, d.distributor_id
FROM delivery_cells c JOIN p ON p.k = replace(regexp_replace(c.product_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی') JOIN d ON d.k = replace(regexp_replace(c.distributor_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی')
