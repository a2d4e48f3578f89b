WITH keyed(table_name, parts, content) AS (
    SELECT 'product', [productid::VARCHAR], to_json(t) FROM (SELECT * EXCLUDE (data_date) FROM product) t
    UNION ALL
    SELECT 'salesorderheader', [salesorderid::VARCHAR], to_json(t)
    FROM (SELECT * EXCLUDE (data_date) FROM salesorderheader) t
    UNION ALL
    SELECT 'salesorderdetail', [salesorderid, salesorderdetailid]::VARCHAR[], to_json(t)
    FROM (SELECT * EXCLUDE (data_date) FROM salesorderdetail) t
    UNION ALL
    SELECT 'salesorderheadersalesreason', [salesorderid, salesreasonid]::VARCHAR[], to_json(t)
    FROM salesorderheadersalesreason t
    UNION ALL
    SELECT source_table,
           CASE source_table
               WHEN 'specialofferproduct' THEN [specialofferid, productid]::VARCHAR[]
               WHEN 'salespersonquotahistory'
                   THEN [businessentityid::VARCHAR, strftime(quotadate, '%Y-%m-%d %H:%M:%S.%f')]
               WHEN 'salesterritoryhistory'
                   THEN [businessentityid::VARCHAR, territoryid::VARCHAR, strftime(startdate, '%Y-%m-%d %H:%M:%S.%f')]
           END,
           to_json(t)
    FROM assignments t
)
SELECT table_name, array_to_string(list_transform(parts, lambda part: coalesce(part, '')), '|') AS key_value,
       count(*) AS row_count, count(DISTINCT content) AS variants, list_count(parts) < len(parts) AS has_null
FROM keyed
WHERE parts IS NOT NULL
GROUP BY table_name, parts
HAVING row_count > 1 OR has_null
