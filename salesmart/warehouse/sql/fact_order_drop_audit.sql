SELECT CASE
           WHEN h.salesorderid IS NULL THEN 'no_header'
           WHEN orderdate NOT IN (FROM calendar_days) THEN 'order_date'
           WHEN duedate NOT IN (FROM calendar_days) THEN 'due_date'
           WHEN shipdate IS NULL OR shipdate NOT IN (FROM calendar_days) THEN 'ship_date'
           WHEN customer_id IS NULL THEN 'customer'
           WHEN sales_person_id IS NULL THEN 'sales_person'
           WHEN sales_territory_id IS NULL THEN 'territory'
           WHEN ship_method_id IS NULL THEN 'ship_method'
           WHEN currency_rate_id IS NULL THEN 'currency_rate'
           WHEN special_offer_id IS NULL THEN 'special_offer'
           WHEN product_id IS NULL THEN 'product'
           ELSE 'kept'
       END AS outcome,
       count(*) AS line_count, count(DISTINCT l.salesorderid) AS order_count, sum(amount) AS line_amount
FROM priced_lines l
LEFT JOIN current_headers h ON h.salesorderid = l.salesorderid
LEFT JOIN fact_order_complete ON nk_sales_order = l.salesorderid AND nk_sales_order_detail = l.salesorderdetailid
GROUP BY 1
