WITH stored AS (
    SELECT * FROM product WHERE data_date <= DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY productid ORDER BY data_date DESC) = 1
), opened AS (
    SELECT * FROM current_products ANTI JOIN stored USING (productid, standardcost) WHERE discontinueddate IS NULL
)
SELECT productid AS nk_product, name, standardcost AS standard_cost, listprice AS list_price,
       TIMESTAMP '2024-09-01' AS valid_from,
       if(productid IN (SELECT productid FROM opened), TIMESTAMP '2025-01-01', NULL) AS valid_to
FROM stored
UNION ALL
SELECT productid, name, standardcost, listprice, TIMESTAMP '2025-01-01', NULL FROM opened
