-- Rows dated on or before the newest date of all earlier batches.
WITH pb AS (SELECT batch_id, MAX(as_of_datetime) AS mx, COUNT(*) AS rows FROM stg_factory_stock GROUP BY batch_id),
     mk AS (SELECT batch_id, rows, MAX(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
            FROM pb)
SELECT mk.batch_id, mk.mark, mk.rows,
       COUNT(s.batch_id) AS late_rows, COALESCE(SUM(s.on_hand_qty), 0)::BIGINT AS late_qty
FROM mk LEFT JOIN stg_factory_stock s ON s.batch_id = mk.batch_id AND s.as_of_datetime <= mk.mark
GROUP BY mk.batch_id, mk.mark, mk.rows
