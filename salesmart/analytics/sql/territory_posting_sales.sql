WITH postings AS (
    SELECT * FROM assignments
    WHERE source_table = 'salesterritoryhistory' AND businessentityid IS NOT NULL AND startdate IS NOT NULL
), credited AS (
    SELECT p.rowguid, salesorderid, totaldue, h.territoryid <> p.territoryid AS elsewhere
    FROM current_headers h
    JOIN postings p ON businessentityid = salespersonid
        AND orderdate::DATE BETWEEN startdate::DATE AND coalesce(enddate::DATE, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY salesorderid ORDER BY startdate DESC, p.rowguid DESC) = 1
)
SELECT rowguid, businessentityid, territoryid, count(salesorderid) AS order_count,
       coalesce(sum(totaldue), 0) AS total_sales, count(*) FILTER (elsewhere) AS orders_elsewhere
FROM postings
LEFT JOIN credited USING (rowguid)
GROUP BY 1, 2, 3
