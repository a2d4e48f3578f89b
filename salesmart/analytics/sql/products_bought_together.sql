WITH baskets AS (
    SELECT salesorderid, productid, count(*) OVER (PARTITION BY productid) AS orders_with
    FROM current_lines GROUP BY salesorderid, productid
)
SELECT a.productid AS product_a, b.productid AS product_b, count(*) AS orders_both,
       a.orders_with AS orders_a, b.orders_with AS orders_b,
       count(*) * (SELECT count(DISTINCT salesorderid) FROM baskets) / (a.orders_with * b.orders_with) AS lift
FROM baskets a
JOIN baskets b ON a.salesorderid = b.salesorderid AND a.productid < b.productid
GROUP BY a.productid, b.productid, a.orders_with, b.orders_with
HAVING count(*) >= 3
