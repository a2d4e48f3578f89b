SELECT md5(lookup_id::VARCHAR) AS sales_territory_id, lookup_id AS nk_territory, name,
       countryregioncode AS country_region_code, territorygroup AS "group", modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM lookups
WHERE source_table = 'salesterritory'
