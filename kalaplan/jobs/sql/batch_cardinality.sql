-- Rows and distinct values of the two newest staged batches (nulls count as values in triples).
WITH ids AS (SELECT DISTINCT batch_id FROM stg_factory_stock WHERE batch_id IS NOT NULL),
     ab AS (SELECT (SELECT batch_id FROM ids ORDER BY batch_id DESC LIMIT 1 OFFSET 1) AS a,
                   (SELECT MAX(batch_id) FROM ids) AS b)
SELECT CASE WHEN batch_id = (SELECT a FROM ab) THEN 'A' ELSE 'B' END AS side, batch_id, COUNT(*) AS rows,
       COUNT(DISTINCT factory_id) AS factories, COUNT(DISTINCT product_id) AS products,
       COUNT(DISTINCT product_batch_no) AS lots,
       COUNT(DISTINCT (factory_id, product_id, product_batch_no)) AS triples
FROM stg_factory_stock WHERE batch_id IN ((SELECT a FROM ab), (SELECT b FROM ab))
GROUP BY batch_id
