SELECT sales_order_id, product_id, customer_id, order_date, order_qty, total_due
FROM fact_order
JOIN dim_product_history USING (product_id)
