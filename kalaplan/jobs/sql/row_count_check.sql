-- Source, extract and staging counts per FACTORY_INVENTORY manifest.
WITH s AS (SELECT batch_id, COUNT(*) AS n FROM stg_factory_stock GROUP BY batch_id)
SELECT m.batch_id, m.source_row_count AS source_rows, m.row_count AS extract_rows,
       COALESCE(s.n, 0) AS staging_rows,
       COALESCE(m.source_row_count IS NOT NULL AND m.row_count IS NOT NULL AND m.source_row_count = m.row_count
                AND m.row_count = COALESCE(s.n, 0), FALSE) AS ok
FROM extract_manifests m LEFT JOIN s USING (batch_id)
WHERE trim(m.batch_type) = 'FACTORY_INVENTORY'
