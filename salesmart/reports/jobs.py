"""Report jobs that read extracts directly, without building the warehouse first. Each product has one version."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.reports import sales
from salesmart.warehouse.facts import order_summary
from salesmart.warehouse.jobs import current_view


def monthly_sales_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, line count, revenue per line and revenue growth for each month, newest first."""
    view = current_view(spark, source_dir)
    return sales.monthly_growth(order_summary(view.staged, view.keys), view.table)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten customers by total spend."""
    view = current_view(spark, source_dir)
    return sales.top_customers(order_summary(view.staged, view.keys), view.table)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue, with their rank by units sold."""
    view = current_view(spark, source_dir)
    return sales.top_products(view.table("fact_order"), view.table)


def top_salespeople(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten salespeople by total sales."""
    view = current_view(spark, source_dir)
    return sales.top_salespeople(order_summary(view.staged, view.keys), view.table)


def top_customers_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top customers, counting each order once regardless of its line count."""
    view = current_view(spark, source_dir)
    return sales.top_customers(
        sales.count_orders_once(order_summary(view.staged, view.keys)), view.table
    )


def top_salespeople_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top salespeople, counting each order once regardless of its line count."""
    view = current_view(spark, source_dir)
    return sales.top_salespeople(
        sales.count_orders_once(order_summary(view.staged, view.keys)), view.table
    )


def top_products_by_line_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top products, computing revenue from line amounts instead of order totals."""
    view = current_view(spark, source_dir)
    return sales.top_products(
        sales.use_line_amounts(view.table("fact_order")), view.table
    )
