-- Every product id, every trimmed English title and 'no-such-product', resolved to a product id.
WITH ids AS (SELECT product_id::VARCHAR AS identifier FROM dim_product
             UNION SELECT trim(title_en) FROM dim_product WHERE length(trim(title_en)) > 0
             UNION SELECT 'no-such-product'),
     by_id AS (SELECT product_id::VARCHAR AS identifier, MIN(product_id) AS pid FROM dim_product GROUP BY 1),
     by_name AS (SELECT trim(title_en) AS identifier, MIN(product_id) AS pid FROM dim_product
                 WHERE length(trim(title_en)) > 0 GROUP BY 1)
SELECT i.identifier, COALESCE(a.pid, b.pid) AS product_id
FROM ids i LEFT JOIN by_id a USING (identifier) LEFT JOIN by_name b USING (identifier)
