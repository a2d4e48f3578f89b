SELECT md5(lookup_id::VARCHAR) AS ship_method_id, lookup_id AS nk_ship_method, name, shipbase AS ship_base,
       shiprate AS ship_rate, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM lookups
WHERE source_table = 'shipmethod'
