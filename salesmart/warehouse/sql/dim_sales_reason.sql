SELECT md5(lookup_id::VARCHAR) AS sales_reason_id, lookup_id AS nk_sales_reason, reasontype AS reason_type,
       modifieddate AS modified_date, TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM lookups
WHERE source_table = 'salesreason'
