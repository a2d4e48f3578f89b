-- Every distinct row of the 17 typed tables in one shape, with its values as JSON text.
WITH stacked(table_name, row_key, data_date, cells) AS (
    SELECT 'person', businessentityid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM person) t
    UNION SELECT 'employee', businessentityid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM employee) t
    UNION SELECT 'product', productid, data_date, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM product) t
    UNION SELECT 'salesperson', businessentityid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM salesperson) t
    UNION SELECT 'salesstore', businessentityid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM salesstore) t
    UNION SELECT 'salescustomer', customerid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM salescustomer) t
    UNION SELECT 'salesorderheader', salesorderid, data_date, to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorderheader) t
    UNION SELECT 'salesorderdetail', salesorderid || '-' || salesorderdetailid, data_date, to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorderdetail) t
    UNION SELECT 'salesorderheadersalesreason', salesorderid || '-' || salesreasonid, NULL, to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM salesorderheadersalesreason) t
    UNION SELECT source_table, lookup_id, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM lookups) t
    WHERE source_table IN ('shipmethod', 'currencyrate', 'salesreason', 'salesterritory', 'specialoffer')
    UNION SELECT source_table, rowguid, NULL, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM assignments) t
    WHERE source_table IN ('specialofferproduct', 'salespersonquotahistory', 'salesterritoryhistory')
)
SELECT table_name, row_key, data_date::DATE AS data_date, (cells ->> 'modifieddate')::TIMESTAMP::DATE AS modified_day,
       CASE table_name
           WHEN 'specialofferproduct' THEN (cells ->> 'specialofferid') || '-' || (cells ->> 'productid')
           WHEN 'salespersonquotahistory' THEN (cells ->> 'businessentityid') || '-' || (cells ->> 'quotadate')
           WHEN 'salesterritoryhistory'
               THEN (cells ->> 'businessentityid') || '-' || (cells ->> 'territoryid') || '-' || (cells ->> 'startdate')
           ELSE row_key
       END AS key_value,
       rank() OVER (PARTITION BY table_name, row_key ORDER BY data_date DESC) = 1 AS is_current,
       cells
FROM stacked
