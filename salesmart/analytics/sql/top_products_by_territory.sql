SELECT territoryid, year(orderdate)::INT AS order_year, productid, name AS product_name, sum(amount) AS revenue,
       sum(orderqty)::BIGINT AS units,
       rank() OVER (PARTITION BY territoryid, order_year ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (PARTITION BY territoryid, order_year ORDER BY units DESC) AS units_rank
FROM priced_lines
JOIN current_headers USING (salesorderid)
LEFT JOIN current_products USING (productid)
WHERE territoryid IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY territoryid, order_year ORDER BY revenue DESC, productid) <= 10
