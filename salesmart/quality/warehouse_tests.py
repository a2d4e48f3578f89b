"""Data quality tests that run at the end of every warehouse build."""

from salesmart.quality.suite import ColumnTest, foreign_key, not_null, primary_key


def _primary_key_tests(
    table: str, key: str, *required_columns: str
) -> list[ColumnTest]:
    return [
        not_null(table, key),
        primary_key(table, key),
        *(not_null(table, column) for column in required_columns),
    ]


WAREHOUSE_TESTS = (
    *_primary_key_tests("dim_date", "date_id"),
    *_primary_key_tests("dim_currency", "currency_code"),
    *_primary_key_tests("dim_sales_reason", "sales_reason_id"),
    *_primary_key_tests("dim_currency_rate", "currency_rate_id", "nk_currency_rate"),
    *_primary_key_tests("dim_sales_territory", "sales_territory_id", "nk_territory"),
    *_primary_key_tests("dim_ship_method", "ship_method_id", "nk_ship_method"),
    *_primary_key_tests("dim_special_offer", "special_offer_id", "nk_special_offer"),
    *_primary_key_tests("dim_sales_person", "sales_person_id", "nk_sales_person"),
    *_primary_key_tests("dim_store", "store_id", "nk_store"),
    *_primary_key_tests("dim_customer", "customer_id", "nk_customer"),
    *_primary_key_tests("fact_order", "sales_order_id"),
    foreign_key(
        "dim_currency_rate", "from_currency_code", "dim_currency", "currency_code"
    ),
    foreign_key(
        "dim_currency_rate", "to_currency_code", "dim_currency", "currency_code"
    ),
    foreign_key("dim_sales_person", "sales_territory_id", "dim_sales_territory"),
    foreign_key("dim_store", "sales_person_id", "dim_sales_person"),
    foreign_key("dim_customer", "store_id", "dim_store"),
    foreign_key("dim_customer", "sales_territory_id", "dim_sales_territory"),
    foreign_key("fact_order", "order_date", "dim_date", "date_id"),
    foreign_key("fact_order", "due_date", "dim_date", "date_id"),
    foreign_key("fact_order", "ship_date", "dim_date", "date_id"),
    foreign_key("fact_order", "customer_id", "dim_customer"),
    foreign_key("fact_order", "ship_method_id", "dim_ship_method"),
    foreign_key("fact_order", "sales_person_id", "dim_sales_person"),
    foreign_key("fact_order", "sales_territory_id", "dim_sales_territory"),
    foreign_key("fact_order", "special_offer_id", "dim_special_offer"),
    foreign_key("fact_order", "product_id", "dim_product"),
)
