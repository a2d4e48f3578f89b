-- Natural keys stand in for their hashes, as they count the same.
WITH runs(run) AS (
    VALUES (DATE '2024-08-31'), (DATE '2024-09-01')
), headers AS (
    SELECT * FROM salesorderheader JOIN runs ON data_date <= run
    QUALIFY row_number() OVER (PARTITION BY run, salesorderid ORDER BY data_date DESC) = 1
), lines AS (
    SELECT * FROM salesorderdetail JOIN runs ON data_date <= run
    QUALIFY row_number() OVER (PARTITION BY run, salesorderid, salesorderdetailid ORDER BY data_date DESC) = 1
), costs AS (
    SELECT run AS seen, productid, arg_max(standardcost, data_date) AS cost
    FROM product JOIN runs ON data_date <= run GROUP BY ALL
), versions AS (
    SELECT DISTINCT run, productid, cost FROM costs JOIN runs ON seen <= run
), members AS (
    SELECT run, table_name, id
    FROM (
        SELECT 'dim_currency_rate', nk_currency_rate, modified_date FROM dim_currency_rate
        UNION ALL SELECT 'dim_sales_territory', nk_territory, modified_date FROM dim_sales_territory
        UNION ALL SELECT 'dim_sales_reason', nk_sales_reason, modified_date FROM dim_sales_reason
        UNION ALL SELECT 'dim_ship_method', nk_ship_method, modified_date FROM dim_ship_method
        UNION ALL SELECT 'dim_special_offer', nk_special_offer, modified_date FROM dim_special_offer
        UNION ALL SELECT 'dim_sales_person', businessentityid, modifieddate FROM salesperson
        UNION ALL SELECT 'dim_store', businessentityid, modifieddate FROM salesstore
        UNION ALL SELECT 'dim_customer', customerid, modifieddate FROM salescustomer
    ) t(table_name, id, modified)
    JOIN runs ON modified::DATE <= run
), links AS (
    SELECT * FROM assignments JOIN runs ON modifieddate::DATE <= run
), first_columns(run, table_name, value) AS (
    SELECT run, table_name, id::VARCHAR FROM members
    UNION ALL SELECT unnest((SELECT list(run) FROM runs)), 'dim_date', midnight::VARCHAR FROM calendar_days
    UNION ALL SELECT unnest((SELECT list(run) FROM runs)), 'dim_currency', currency_code FROM dim_currency
    UNION ALL SELECT run, 'dim_product', productid::VARCHAR FROM versions
    UNION ALL SELECT run, 'fact_sales_quota_history', rowguid FROM links WHERE source_table = 'salespersonquotahistory'
    UNION ALL
    SELECT run, 'fact_sales_territory_history', rowguid
    FROM links
    WHERE source_table = 'salesterritoryhistory' AND startdate IN (FROM calendar_days)
      AND businessentityid IN (SELECT id FROM members m WHERE m.run = links.run AND table_name = 'dim_sales_person')
      AND territoryid IN (SELECT id FROM members m WHERE m.run = links.run AND table_name = 'dim_sales_territory')
    UNION ALL
    SELECT run, 'fact_order_reason', salesorderid::VARCHAR
    FROM salesorderheadersalesreason r
    JOIN headers h USING (salesorderid)
    WHERE r.modifieddate::DATE <= run AND orderdate IN (FROM calendar_days)
      AND salesreasonid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_sales_reason')
    UNION ALL
    SELECT run, 'fact_order', salesorderid || '-' || salesorderdetailid
    FROM headers h
    JOIN lines USING (run, salesorderid)
    JOIN versions USING (run, productid)
    WHERE orderdate IN (FROM calendar_days) AND duedate IN (FROM calendar_days) AND shipdate IN (FROM calendar_days)
      AND customerid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_customer')
      AND salespersonid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_sales_person')
      AND territoryid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_sales_territory')
      AND shipmethodid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_ship_method')
      AND currencyrateid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_currency_rate')
      AND specialofferid IN (SELECT id FROM members m WHERE m.run = h.run AND table_name = 'dim_special_offer')
), per_key AS (
    SELECT table_name, value,
           count(*) FILTER (run = DATE '2024-08-31') AS earlier, count(*) FILTER (run = DATE '2024-09-01') AS later
    FROM first_columns GROUP BY ALL
)
SELECT table_name, coalesce(sum(earlier), 0)::BIGINT AS rows_before, coalesce(sum(later), 0)::BIGINT AS rows_after,
       count(*) FILTER (later > 0) AS distinct_keys, count(*) FILTER (earlier = 0) AS new_keys,
       count(*) FILTER (later = 0) AS lost_keys
FROM warehouse_table_names
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
