SELECT salesorderid AS nk_sales_order, salesorderdetailid AS nk_sales_order_detail,
       if(year(orderdate) BETWEEN 2020 AND 2025, strftime(orderdate, '%Y%m%d')::INT, NULL) AS order_date,
       if(year(duedate) BETWEEN 2020 AND 2025, strftime(duedate, '%Y%m%d')::INT, NULL) AS due_date,
       if(year(shipdate) BETWEEN 2020 AND 2025, strftime(shipdate, '%Y%m%d')::INT, NULL) AS ship_date,
       (SELECT customer_id FROM dim_customer WHERE nk_customer = customerid) AS customer_id,
       (SELECT sales_person_id FROM dim_sales_person WHERE nk_sales_person = salespersonid) AS sales_person_id,
       (SELECT sales_territory_id FROM dim_sales_territory WHERE nk_territory = territoryid) AS sales_territory_id,
       (SELECT ship_method_id FROM dim_ship_method WHERE nk_ship_method = shipmethodid) AS ship_method_id,
       (SELECT currency_rate_id FROM dim_currency_rate WHERE nk_currency_rate = currencyrateid) AS currency_rate_id,
       if(productid IN (SELECT productid FROM product), md5(productid::VARCHAR), NULL) AS product_id,
       (SELECT special_offer_id FROM dim_special_offer WHERE nk_special_offer = specialofferid) AS special_offer_id,
       orderqty AS order_qty, amount AS line_amount
FROM current_headers
JOIN priced_lines USING (salesorderid)
