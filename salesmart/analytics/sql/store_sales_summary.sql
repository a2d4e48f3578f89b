SELECT s.businessentityid AS storeid, s.name AS store_name, count(DISTINCT c.customerid) AS accounts,
       count(salesorderid) AS order_count, coalesce(sum(totaldue), 0) AS total_sales,
       count(*) FILTER (h.salespersonid = s.salespersonid) AS own_seller_orders, max(orderdate)::DATE AS last_order
FROM salesstore s
LEFT JOIN salescustomer c ON c.storeid = s.businessentityid
LEFT JOIN current_headers h ON h.customerid = c.customerid
GROUP BY 1, 2
