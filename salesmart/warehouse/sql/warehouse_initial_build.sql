WITH first_columns(table_name, value) AS (
    SELECT 'dim_date', strftime(midnight, '%Y%m%d') FROM calendar_days
    UNION ALL SELECT 'dim_currency', currency_code FROM dim_currency
    UNION ALL SELECT 'dim_currency_rate', currency_rate_id FROM dim_currency_rate
    UNION ALL SELECT 'dim_sales_territory', sales_territory_id FROM dim_sales_territory
    UNION ALL SELECT 'dim_sales_reason', sales_reason_id FROM dim_sales_reason
    UNION ALL SELECT 'dim_ship_method', ship_method_id FROM dim_ship_method
    UNION ALL SELECT 'dim_special_offer', special_offer_id FROM dim_special_offer
    UNION ALL SELECT 'dim_sales_person', sales_person_id FROM dim_sales_person
    UNION ALL SELECT 'dim_store', store_id FROM dim_store
    UNION ALL SELECT 'dim_customer', customer_id FROM dim_customer
    UNION ALL SELECT 'dim_product', md5(productid::VARCHAR) FROM current_products
    UNION ALL SELECT 'fact_order', sales_order_id FROM fact_order
    UNION ALL SELECT 'fact_order_reason', sales_order_reason_id FROM fact_order_reason
    UNION ALL SELECT 'fact_sales_quota_history', sales_quota_history_id FROM fact_sales_quota_history
    UNION ALL SELECT 'fact_sales_territory_history', sales_territory_history_id FROM fact_sales_territory_history
)
SELECT table_name, count(value) AS row_count, count(DISTINCT value) AS distinct_keys,
       min(value) AS min_key, max(value) AS max_key
FROM warehouse_table_names
LEFT JOIN first_columns USING (table_name)
GROUP BY table_name
