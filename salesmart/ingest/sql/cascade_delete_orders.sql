SELECT *
FROM (
    SELECT 'salesorderheader' AS table_name, salesorderid::VARCHAR AS row_key, salesorderid FROM current_headers
    UNION ALL
    SELECT 'salesorderdetail', salesorderid || '-' || salesorderdetailid, salesorderid FROM current_lines
    UNION ALL
    SELECT 'salesorderheadersalesreason', salesorderid || '-' || salesreasonid, salesorderid
    FROM salesorderheadersalesreason
)
WHERE salesorderid IN (SELECT salesorderid FROM current_headers WHERE status = 6)
