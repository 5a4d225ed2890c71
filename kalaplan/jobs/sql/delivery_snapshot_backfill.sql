-- Six-month delivery average and eligibility of every pair for each Jalali month of 1402 and 1403.
{planning_grid},
     wanted AS (SELECT 12 * y + m AS i,
                       DATE '1970-01-01' + (365 * (y - 1) + (8 * y + 21) // 33 - 492268
                                            + CASE WHEN m <= 7 THEN 31 * (m - 1) ELSE 186 + 30 * (m - 7) END)::INTEGER AS snapshot_date
                FROM range(1402, 1404) a(y), range(1, 13) b(m)),
     pairs AS (SELECT DISTINCT product_id, distributor_id FROM kept WHERE m6 IS NOT NULL),
     found AS (SELECT snapshot_date, p.product_id, p.distributor_id, SUM(q) AS s, COUNT(q) AS c
               FROM pairs p CROSS JOIN wanted w
               LEFT JOIN kept k ON k.product_id = p.product_id AND k.distributor_id = p.distributor_id
                               AND 12 * (k.m6 // 100) + k.m6 % 100 BETWEEN w.i - 5 AND w.i
               GROUP BY ALL)
SELECT snapshot_date::DATE AS snapshot_date, product_id, distributor_id,
       CASE WHEN c > 0 THEN ((CASE WHEN s < 0 THEN -1 ELSE 1 END)
            * ((abs(s)::HUGEINT * 20000 + c) // (2 * c)))::DECIMAL(18,0) * 0.0001 ELSE 0 END AS delivered_qty_ma_6,
       c > 0 AS has_delivery_last_6m
FROM found
