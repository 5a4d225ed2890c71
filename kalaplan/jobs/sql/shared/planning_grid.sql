WITH filled AS (
WITH k AS (SELECT product_id, distributor_id, as_of_datetime, sales_qty FROM src_sales
           WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL AND sales_qty <> 0
             AND as_of_datetime BETWEEN DATE '2024-09-01' AND DATE '2025-03-10'),
     n AS (SELECT *, (as_of_datetime - DATE '1970-01-01') + 492268 AS n FROM k),
     y AS (SELECT *, 1 + (33 * n + 3) // 12053 AS y FROM n),
     kk AS (SELECT *, n - 365 * (y - 1) - (8 * y + 21) // 33 AS kd FROM y),
     m AS (SELECT *, CASE WHEN kd < 216 THEN kd // 31 ELSE (kd - 6) // 30 END AS m0 FROM kk),
     j AS (SELECT *, (CASE WHEN kd < 216 THEN kd - 31 * m0 ELSE kd - 6 - 30 * m0 END + 1) AS jd FROM m),
     base AS (SELECT product_id, distributor_id, (as_of_datetime - (jd - 1)::INTEGER)::DATE AS month_start,
                     SUM(sales_qty)::BIGINT AS monthly_sales
              FROM j GROUP BY ALL)
SELECT * FROM base
UNION ALL
SELECT DISTINCT product_id, distributor_id, DATE '2025-02-19', 0::BIGINT FROM base b
WHERE NOT EXISTS (SELECT 1 FROM base c WHERE c.product_id = b.product_id AND c.distributor_id = b.distributor_id
                  AND c.month_start = DATE '2025-02-19')
),
w AS (SELECT *,
  SUM(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS s3,
  COUNT(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS c3,
  SUM(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS s6,
  COUNT(monthly_sales) OVER (PARTITION BY product_id, distributor_id ORDER BY month_start ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS c6
  FROM filled),
     sales_ma AS (SELECT product_id, distributor_id, month_start, monthly_sales,
  CASE WHEN c3 > 0 THEN ((CASE WHEN s3 < 0 THEN -1 ELSE 1 END) * ((abs(s3)::HUGEINT * 20000 + c3) // (2 * c3)))::DECIMAL(18,0) * 0.0001 END::DECIMAL(18,4) AS sales_ma_3,
  CASE WHEN c6 > 0 THEN ((CASE WHEN s6 < 0 THEN -1 ELSE 1 END) * ((abs(s6)::HUGEINT * 20000 + c6) // (2 * c6)))::DECIMAL(18,0) * 0.0001 END::DECIMAL(18,4) AS sales_ma_6
FROM w),
     snap_sales AS (SELECT product_id, distributor_id, monthly_sales AS sales_mtd, sales_ma_3, sales_ma_6
                    FROM sales_ma WHERE month_start = DATE '2025-02-19'),
     snap_stock AS (SELECT product_id, distributor_id, SUM(on_hand_qty) AS on_hand_qty FROM src_distributor_stock
                    WHERE distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL
                      AND on_hand_qty <> 0 AND as_of_datetime = DATE '2025-03-10'
                      AND regexp_replace(status, '\s+$', '') IN ('موجودي', 'در راه')
                    GROUP BY product_id, distributor_id),
     snap_factory AS (SELECT product_id, SUM(on_hand_qty) AS supply FROM src_factory_stock
                      WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND on_hand_qty <> 0
                        AND as_of_datetime = DATE '2025-03-10' GROUP BY product_id),
     snap_target AS (SELECT product_id, SUM(target_quantity) AS target FROM src_targets
                     WHERE product_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
                       AND target_quantity IS NOT NULL AND year = 1403 AND month = 12 GROUP BY product_id),
     wb AS (SELECT file_name, table_names,
                   CASE WHEN regexp_matches(file_name, '^[^-]*-[^-]*-')
                         AND length(regexp_replace(regexp_extract(file_name, '^[^-]*-([^-]*)-', 1), '^\s+|\s+$', '', 'g')) > 0
                        THEN regexp_replace(regexp_extract(file_name, '^[^-]*-([^-]*)-', 1), '^\s+|\s+$', '', 'g') END AS factory
            FROM archive_members WHERE lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')),
     tb AS (SELECT file_name, lower(nfc_normalize(regexp_replace(regexp_replace(regexp_replace(factory, '^\s+|\s+$', '', 'g'), '\p{Cf}', '', 'g'), '\s', '', 'g'))) AS fk, lower(nfc_normalize(regexp_replace(regexp_replace(regexp_replace(unnest(table_names), '^\s+|\s+$', '', 'g'), '\p{Cf}', '', 'g'), '\s', '', 'g'))) AS tk
            FROM wb WHERE factory IS NOT NULL),
     counted AS (SELECT DISTINCT file_name FROM tb
                 WHERE tk = fk OR contains(tk, fk) OR contains(fk, tk)),
     typed AS (SELECT source_file, row_no, COALESCE(product_name, '') AS product_name, COALESCE(distributor_name, '') AS distributor_name, COALESCE(receipt_status, '') AS receipt_status, CASE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND abs(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE) < 3000000 THEN (DATE '1899-12-30' + trunc(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')::DOUBLE)::INTEGER)::DATE WHEN regexp_full_match(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '\d{4}[-/]\d{1,2}[-/]\d{1,2}') AND year(try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')) >= 1700 THEN try_strptime(replace(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')::DATE END AS delivery_date, CASE WHEN regexp_full_match(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND abs(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')::DOUBLE) < 3000000 THEN (DATE '1899-12-30' + trunc(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')::DOUBLE)::INTEGER)::DATE WHEN regexp_full_match(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '\d{4}[-/]\d{1,2}[-/]\d{1,2}') AND year(try_strptime(replace(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')) >= 1700 THEN try_strptime(replace(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g'), '/', '-'), '%Y-%m-%d')::DATE END AS expiry_date, CASE WHEN regexp_full_match(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g')::DOUBLE)::BIGINT END AS delivered_quantity, CASE WHEN regexp_full_match(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN trunc(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g')::DOUBLE)::BIGINT END::INTEGER AS days_between_delivery_release, CASE WHEN regexp_full_match(regexp_replace(month, '^\s+|\s+$', '', 'g'), '[+-]?\d{1,9}') THEN regexp_replace(month, '^\s+|\s+$', '', 'g')::INTEGER END AS month, (COALESCE(length(regexp_replace(drug_code, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(product_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(distributor_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(batch_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(expiry_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_up, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivered_quantity_round_down, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(request_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(delivery_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(month, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_letter_number, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(warehouse_exit_details, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(receipt_status, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(release_date, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(days_between_delivery_release, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(routine_delivery_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(supply_chain_request_quantity, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(factory_name, '^\s+|\s+$', '', 'g')) = 0, TRUE) AND COALESCE(length(regexp_replace(description, '^\s+|\s+$', '', 'g')) = 0, TRUE)) AS blank FROM delivery_cells WHERE source_file IN (SELECT file_name FROM counted)),
     p AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(product_id) AS product_id FROM dim_product WHERE title IS NOT NULL AND product_id IS NOT NULL GROUP BY 1 HAVING MIN(product_id) = MAX(product_id)),
     d AS (SELECT replace(regexp_replace(title, '^\s+|\s+$', '', 'g'), 'ي', 'ی') AS k, MIN(distributor_id) AS distributor_id FROM dim_distributor WHERE title IS NOT NULL AND distributor_id IS NOT NULL GROUP BY 1 HAVING MIN(distributor_id) = MAX(distributor_id)),
     kept AS (SELECT p.product_id, d.distributor_id, t.delivered_quantity AS q,
                     CASE WHEN t.month > 0 AND length(t.month::VARCHAR) = 6 THEN t.month
                          WHEN t.month > 0 AND length(t.month::VARCHAR) = 8 THEN t.month // 100 END AS m6
              FROM typed t JOIN p ON p.k = replace(regexp_replace(t.product_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی')
                           JOIN d ON d.k = replace(regexp_replace(t.distributor_name, '^\s+|\s+$', '', 'g'), 'ي', 'ی')
              WHERE NOT t.blank AND length(t.product_name) > 0 AND length(t.distributor_name) > 0
                AND t.delivered_quantity IS NOT NULL AND t.delivered_quantity <> 0
                AND regexp_replace(t.receipt_status, '\s+$', '') = 'رسید شده'),
     snap_deliv AS (SELECT product_id, distributor_id,
                           SUM(CASE WHEN m6 BETWEEN 140307 AND 140312 THEN q END) AS s,
                           COUNT(CASE WHEN m6 BETWEEN 140307 AND 140312 THEN q END) AS c
                    FROM kept WHERE m6 IS NOT NULL GROUP BY product_id, distributor_id),
     dists AS (SELECT distributor_id FROM snap_stock UNION SELECT distributor_id FROM snap_sales
               UNION SELECT distributor_id FROM snap_deliv),
     prods AS (SELECT product_id FROM snap_factory UNION SELECT product_id FROM snap_stock
               UNION SELECT product_id FROM snap_sales UNION SELECT product_id FROM snap_target
               UNION SELECT product_id FROM snap_deliv),
     grid AS (SELECT d.distributor_id, p.product_id,
       COALESCE(st.on_hand_qty, 0)::DOUBLE AS distributor_inventory,
       COALESCE(sa.sales_ma_3, 0)::DOUBLE AS sales_ma_3, COALESCE(sa.sales_ma_6, 0)::DOUBLE AS sales_ma_6,
       COALESCE(sa.sales_mtd, 0)::DOUBLE AS sales_mtd,
       GREATEST(COALESCE(sa.sales_ma_3, 0)::DOUBLE - COALESCE(sa.sales_mtd, 0), 0) AS coverage_demand,
       COALESCE(CASE WHEN de.c > 0 THEN ((CASE WHEN de.s < 0 THEN -1 ELSE 1 END)
                * ((abs(de.s)::HUGEINT * 20000 + de.c) // (2 * de.c)))::DECIMAL(18,0) * 0.0001 END, 0)::DOUBLE AS delivery_ma_6,
       COALESCE(de.c > 0, FALSE) AS has_delivery_last_6m,
       COALESCE(tg.target, 0)::DOUBLE AS target_units, COALESCE(fa.supply, 0)::DOUBLE AS factory_supply
FROM prods p CROSS JOIN dists d
LEFT JOIN snap_stock st ON st.product_id = p.product_id AND st.distributor_id = d.distributor_id
LEFT JOIN snap_sales sa ON sa.product_id = p.product_id AND sa.distributor_id = d.distributor_id
LEFT JOIN snap_deliv de ON de.product_id = p.product_id AND de.distributor_id = d.distributor_id
LEFT JOIN snap_target tg ON tg.product_id = p.product_id
LEFT JOIN snap_factory fa ON fa.product_id = p.product_id)
