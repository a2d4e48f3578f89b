SELECT md5(salesorderid || '-' || salesorderdetailid) AS sales_order_id, salesorderid AS nk_sales_order,
       salesorderdetailid AS nk_sales_order_detail, revisionnumber AS revision_number,
       strftime(orderdate, '%Y%m%d')::INT AS order_date, strftime(duedate, '%Y%m%d')::INT AS due_date,
       strftime(shipdate, '%Y%m%d')::INT AS ship_date, status, onlineorderflag, purchaseordernumber, accountnumber,
       md5(customerid::VARCHAR) AS customer_id, md5(salespersonid::VARCHAR) AS sales_person_id,
       md5(territoryid::VARCHAR) AS sales_territory_id, billtoaddressid AS bill_to_address_id,
       shiptoaddressid AS ship_to_address_id, md5(shipmethodid::VARCHAR) AS ship_method_id,
       creditcardid AS credit_card_id, creditcardapprovalcode AS credit_card_approval_code,
       md5(currencyrateid::VARCHAR) AS currency_rate_id, subtotal AS sub_total, taxamt AS tax_amount, freight,
       totaldue AS total_due, comment, carriertrackingnumber AS carrier_tracking_number, orderqty AS order_qty,
       md5(productid::VARCHAR) AS product_id, md5(specialofferid::VARCHAR) AS special_offer_id,
       unitprice AS unit_price, unitpricediscount AS unit_price_discount, modifieddate AS modified_date,
       TIMESTAMP '2025-01-01' AS created_at, TIMESTAMP '2025-01-01' AS updated_at
FROM fact_lines
