SELECT l.productid, year(orderdate)::INT AS order_year, sum(orderqty)::BIGINT AS units, sum(amount) AS revenue,
       sum(orderqty * coalesce(p.standardcost, first_cost)) AS total_cost, revenue - total_cost AS margin
FROM priced_lines l
JOIN current_headers USING (salesorderid)
JOIN (SELECT productid, arg_min(standardcost, data_date) AS first_cost FROM product GROUP BY 1) USING (productid)
ASOF LEFT JOIN product p ON p.productid = l.productid AND orderdate::DATE > p.data_date
GROUP BY 1, 2
