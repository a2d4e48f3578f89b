SELECT unnest([
    'dim_date', 'dim_currency', 'dim_currency_rate', 'dim_sales_territory', 'dim_sales_reason', 'dim_ship_method',
    'dim_special_offer', 'dim_sales_person', 'dim_store', 'dim_customer', 'dim_product', 'fact_order',
    'fact_order_reason', 'fact_sales_quota_history', 'fact_sales_territory_history'
]) AS table_name
