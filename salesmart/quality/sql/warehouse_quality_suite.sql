WITH versioned_fact AS (
    SELECT f.* FROM fact_order f JOIN dim_product_history USING (product_id)
), tested(table_name, cells) AS (
    SELECT 'dim_date', json_object('date_id', strftime(midnight, '%Y%m%d')) FROM calendar_days
    UNION ALL SELECT 'dim_currency', to_json(t) FROM dim_currency t
    UNION ALL SELECT 'dim_currency_rate', to_json(t) FROM dim_currency_rate t
    UNION ALL SELECT 'dim_sales_territory', to_json(t) FROM dim_sales_territory t
    UNION ALL SELECT 'dim_sales_reason', to_json(t) FROM dim_sales_reason t
    UNION ALL SELECT 'dim_ship_method', to_json(t) FROM dim_ship_method t
    UNION ALL SELECT 'dim_special_offer', to_json(t) FROM dim_special_offer t
    UNION ALL SELECT 'dim_sales_person', to_json(t) FROM dim_sales_person t
    UNION ALL SELECT 'dim_store', to_json(t) FROM dim_store t
    UNION ALL SELECT 'dim_customer', to_json(t) FROM dim_customer t
    UNION ALL SELECT 'dim_product', to_json(t) FROM dim_product_history t
    UNION ALL SELECT 'fact_order', to_json(t) FROM versioned_fact t
), table_keys(table_name, key_column, natural_column) AS (VALUES
    ('dim_date', 'date_id', NULL),
    ('dim_currency', 'currency_code', NULL),
    ('dim_sales_reason', 'sales_reason_id', NULL),
    ('dim_currency_rate', 'currency_rate_id', 'nk_currency_rate'),
    ('dim_sales_territory', 'sales_territory_id', 'nk_territory'),
    ('dim_ship_method', 'ship_method_id', 'nk_ship_method'),
    ('dim_special_offer', 'special_offer_id', 'nk_special_offer'),
    ('dim_sales_person', 'sales_person_id', 'nk_sales_person'),
    ('dim_store', 'store_id', 'nk_store'),
    ('dim_customer', 'customer_id', 'nk_customer'),
    ('dim_product', 'product_id', NULL),
    ('fact_order', 'sales_order_id', NULL)
), tests(table_name, column_name, test_name, parent) AS (
    SELECT table_name, key_column, unnest(['not_null', 'primary_key']), NULL
    FROM table_keys WHERE table_name <> 'dim_product'
    UNION ALL SELECT table_name, natural_column, 'not_null', NULL FROM table_keys WHERE natural_column IS NOT NULL
    UNION ALL SELECT child, column_name, 'foreign_key', parent FROM (VALUES
        ('dim_sales_person', 'sales_territory_id', 'dim_sales_territory'),
        ('dim_store', 'sales_person_id', 'dim_sales_person'),
        ('dim_customer', 'store_id', 'dim_store'),
        ('dim_customer', 'sales_territory_id', 'dim_sales_territory'),
        ('dim_currency_rate', 'from_currency_code', 'dim_currency'),
        ('dim_currency_rate', 'to_currency_code', 'dim_currency'),
        ('fact_order', 'order_date', 'dim_date'),
        ('fact_order', 'due_date', 'dim_date'),
        ('fact_order', 'ship_date', 'dim_date'),
        ('fact_order', 'customer_id', 'dim_customer'),
        ('fact_order', 'ship_method_id', 'dim_ship_method'),
        ('fact_order', 'sales_person_id', 'dim_sales_person'),
        ('fact_order', 'sales_territory_id', 'dim_sales_territory'),
        ('fact_order', 'special_offer_id', 'dim_special_offer'),
        ('fact_order', 'product_id', 'dim_product')
    ) t(child, column_name, parent)
), seen AS (
    SELECT table_name, column_name, test_name, parent, cells ->> column_name AS value, count(*) AS times
    FROM tested JOIN tests USING (table_name) GROUP BY ALL
), members AS (
    SELECT DISTINCT table_name AS parent, cells ->> key_column AS value, true AS known
    FROM tested JOIN table_keys USING (table_name)
), failed AS (
    SELECT table_name, column_name, test_name,
           CASE
               WHEN test_name = 'not_null' AND value IS NULL THEN times
               WHEN test_name = 'primary_key' AND value IS NOT NULL AND times > 1 THEN 1
               WHEN test_name = 'foreign_key' AND value IS NOT NULL AND known IS NULL THEN times
           END AS weight
    FROM seen LEFT JOIN members USING (parent, value)
)
SELECT table_name, column_name, test_name, coalesce(sum(weight), 0)::BIGINT AS failures, failures = 0 AS passed
FROM tests
LEFT JOIN failed USING (table_name, column_name, test_name)
GROUP BY 1, 2, 3
