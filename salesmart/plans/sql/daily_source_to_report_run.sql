-- The warehouse shows the new day only if no table failed to load.
WITH shown AS (
    SELECT if(bool_or(status = 'failed'), DATE '2024-08-31', DATE '2024-09-01') FROM staging_daily_load
), headers AS (
    SELECT * FROM salesorderheader
    WHERE data_date <= DATE '2024-08-31' OR (data_date = (FROM shown) AND modifieddate::DATE = data_date)
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY data_date DESC) = 1
), lines AS (
    SELECT * FROM salesorderdetail
    WHERE data_date <= DATE '2024-08-31' OR (data_date = (FROM shown) AND modifieddate::DATE = data_date)
    QUALIFY row_number() OVER (PARTITION BY salesorderid, salesorderdetailid ORDER BY data_date DESC) = 1
), first_versions AS (
    SELECT productid, name, standardcost FROM product WHERE data_date <= DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY data_date DESC) = 1
), versions AS (
    SELECT * FROM first_versions
    UNION ALL
    SELECT DISTINCT productid, name, standardcost
    FROM product ANTI JOIN first_versions USING (productid, standardcost)
    WHERE data_date = (FROM shown) AND modifieddate::DATE = data_date
), known AS (
    SELECT source_table, lookup_id FROM lookups WHERE modifieddate::DATE <= (FROM shown)
)
SELECT md5(productid::VARCHAR) AS product_id, v.name AS product_name,
       sum(orderqty * fact_copies)::BIGINT AS total_units_sold, sum(totaldue * fact_copies) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (ORDER BY total_units_sold DESC NULLS FIRST) AS sales_rank
FROM headers
JOIN lines USING (salesorderid)
JOIN (SELECT *, count(*) OVER (PARTITION BY productid) AS fact_copies FROM versions) v USING (productid)
WHERE orderdate IN (FROM calendar_days) AND duedate IN (FROM calendar_days) AND shipdate IN (FROM calendar_days)
  AND customerid IN (SELECT customerid FROM salescustomer WHERE modifieddate::DATE <= (FROM shown))
  AND salespersonid IN (SELECT businessentityid FROM salesperson WHERE modifieddate::DATE <= (FROM shown))
  AND territoryid IN (SELECT lookup_id FROM known WHERE source_table = 'salesterritory')
  AND shipmethodid IN (SELECT lookup_id FROM known WHERE source_table = 'shipmethod')
  AND currencyrateid IN (SELECT lookup_id FROM known WHERE source_table = 'currencyrate')
  AND specialofferid IN (SELECT lookup_id FROM known WHERE source_table = 'specialoffer')
GROUP BY 1, 2
ORDER BY revenue_rank, product_id, product_name NULLS FIRST
LIMIT 10
