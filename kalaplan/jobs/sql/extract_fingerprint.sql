-- Recomputed fingerprint of each saved extract's description.
SELECT batch_id, batch_type,
       sha256(COALESCE(batch_type, '') || chr(10) || 'factory_stock_extract' || chr(10) || '' || chr(10)
              || strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') || chr(10) || 'False') AS fingerprint,
       COALESCE(sha256(COALESCE(batch_type, '') || chr(10) || 'factory_stock_extract' || chr(10) || '' || chr(10)
              || strftime(CAST(created_at AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') || chr(10) || 'False') = extract_query_hash, FALSE) AS matches
FROM extract_manifests
