WITH old_headers AS (
    SELECT * FROM salesorderheader WHERE data_date <= DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY data_date DESC) = 1
), old_lines AS (
    SELECT * FROM salesorderdetail WHERE data_date <= DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY data_date DESC) = 1
), old_fact AS (
    SELECT h.* EXCLUDE (rowguid, modifieddate, data_date), l.* EXCLUDE (salesorderid, rowguid, data_date)
    FROM old_headers h
    JOIN old_lines l USING (salesorderid)
    WHERE orderdate IN (FROM calendar_days) AND duedate IN (FROM calendar_days) AND shipdate IN (FROM calendar_days)
      AND customerid IN (SELECT customerid FROM salescustomer)
      AND salespersonid IN (SELECT businessentityid FROM salesperson)
      AND territoryid IN (SELECT nk_territory FROM dim_sales_territory)
      AND shipmethodid IN (SELECT nk_ship_method FROM dim_ship_method)
      AND currencyrateid IN (SELECT nk_currency_rate FROM dim_currency_rate)
      AND specialofferid IN (SELECT nk_special_offer FROM dim_special_offer)
      AND productid IN (SELECT productid FROM product)
), new_fact AS (
    SELECT * EXCLUDE (rowguid, data_date, amount) FROM fact_lines
), unmatched AS (
    SELECT *, 'insert' AS side FROM (FROM new_fact EXCEPT FROM old_fact)
    UNION ALL
    SELECT *, 'delete' FROM (FROM old_fact EXCEPT FROM new_fact)
)
SELECT salesorderid AS nk_sales_order, salesorderdetailid AS nk_sales_order_detail,
       if(count(*) OVER line = 2, 'update', side) AS change_type,
       strftime(orderdate, '%Y%m%d')::INT AS order_date, orderqty AS order_qty, totaldue AS total_due
FROM unmatched
WINDOW line AS (PARTITION BY salesorderid, salesorderdetailid)
QUALIFY side = max(side) OVER line
