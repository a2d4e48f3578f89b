-- One row per source row and foreign key that holds no null.
WITH links(table_name, column_name, parent_table) AS (VALUES
    ('employee', 'businessentityid', 'person'),
    ('salesperson', 'businessentityid', 'employee'),
    ('salesperson', 'territoryid', 'salesterritory'),
    ('salesstore', 'salespersonid', 'salesperson'),
    ('salescustomer', 'personid', 'person'),
    ('salescustomer', 'storeid', 'salesstore'),
    ('salescustomer', 'territoryid', 'salesterritory'),
    ('specialofferproduct', 'specialofferid', 'specialoffer'),
    ('specialofferproduct', 'productid', 'product'),
    ('salespersonquotahistory', 'businessentityid', 'salesperson'),
    ('salesterritoryhistory', 'businessentityid', 'salesperson'),
    ('salesterritoryhistory', 'territoryid', 'salesterritory'),
    ('salesorderheader', 'customerid', 'salescustomer'),
    ('salesorderheader', 'salespersonid', 'salesperson'),
    ('salesorderheader', 'territoryid', 'salesterritory'),
    ('salesorderheader', 'shipmethodid', 'shipmethod'),
    ('salesorderheader', 'currencyrateid', 'currencyrate'),
    ('salesorderdetail', 'salesorderid', 'salesorderheader'),
    ('salesorderdetail', 'specialofferid', 'specialofferproduct'),
    ('salesorderheadersalesreason', 'salesorderid', 'salesorderheader'),
    ('salesorderheadersalesreason', 'salesreasonid', 'salesreason')
)
SELECT table_name, row_key, data_date, is_current, parent_table,
       (cells ->> column_name) || if(parent_table = 'specialofferproduct', '-' || (cells ->> 'productid'), '')
           AS parent_key
FROM source_rows
JOIN links USING (table_name)
WHERE parent_key IS NOT NULL
