"""Job entry points that run the analytics on the current records in an extract directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.analytics import customers, estimates, orders, products, sales_team
from salesmart.clock import YEAR_END_RUN
from salesmart.ingest.jobs import lake_to_staging_load
from salesmart.scratch import new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.tables import TableStore


def monthly_sales_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly revenue and growth, counting each order once."""
    return orders.monthly_sales(ExtractSource(spark, source_dir).current)


def territory_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by territory, with subtotals."""
    return orders.territory_rollup(ExtractSource(spark, source_dir).current)


def sales_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales by currency, converted at each order's exchange rate."""
    return orders.by_currency(ExtractSource(spark, source_dir).current)


def sales_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by sales reason type."""
    return orders.by_reason(ExtractSource(spark, source_dir).current)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute shipping lead times and late order counts by ship method and month."""
    return orders.lead_times(ExtractSource(spark, source_dir).current)


def open_order_backlog(
    spark: SparkSession,
    source_dir: str,
    start_date: date = date(2022, 1, 1),
    end_date: date = YEAR_END_RUN.data_date,
) -> DataFrame:
    """Count open and overdue orders for each day in a date range."""
    return orders.daily_backlog(
        ExtractSource(spark, source_dir).versions("salesorderheader"),
        start_date,
        end_date,
    )


def customer_spend_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all customers by spend."""
    return customers.spend_ranking(ExtractSource(spark, source_dir).current)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customers.cohort_retention(ExtractSource(spark, source_dir).current)


def sales_by_income_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly sales by customer income band."""
    return customers.by_income_band(ExtractSource(spark, source_dir).current)


def customer_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign accounts to buying groups and compute each group's spend."""
    return customers.account_groups(ExtractSource(spark, source_dir).current)


def top_products_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each territory and year."""
    return products.top_by_territory(ExtractSource(spark, source_dir).current)


def product_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly revenue and growth per product."""
    return products.monthly_growth(ExtractSource(spark, source_dir).current)


def product_margin_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute yearly margin per product, using the cost in effect when each line was ordered."""
    source = ExtractSource(spark, source_dir)
    return products.yearly_margin(source.current, source.versions("product"))


def special_offer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each special offer's sales and violations of its terms."""
    return products.offer_performance(ExtractSource(spark, source_dir).current)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders."""
    return products.frequent_product_pairs(ExtractSource(spark, source_dir).current)


def cart_product_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare units added to carts with units ordered, by product and month, to identify low conversion."""
    return products.cart_conversion(
        ExtractSource(spark, source_dir).current,
        lake_to_staging_load(spark, source_dir),
    )


def salesperson_quota_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarterly quota attainment per salesperson."""
    return sales_team.quota_attainment(ExtractSource(spark, source_dir).current)


def territory_posting_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the sales made during each territory assignment."""
    return sales_team.territory_assignment_sales(
        ExtractSource(spark, source_dir).current
    )


def org_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales through the organization hierarchy."""
    return sales_team.team_sales(ExtractSource(spark, source_dir).current)


def store_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize sales per reseller."""
    return sales_team.store_sales(ExtractSource(spark, source_dir).current)


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers per month, per year and overall from one stored sketch per month."""
    sketches = estimates.monthly_customer_sketches(
        ExtractSource(spark, source_dir).current
    )
    store = TableStore(spark, new_scratch_path(spark, "summaries"))
    return estimates.estimate_distinct_customers(
        store.replace("monthly_buyers", sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value quantiles per territory and year."""
    return estimates.order_value_quantiles(ExtractSource(spark, source_dir).current)


def approx_best_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products that appear on at least 0.5% of order lines."""
    return estimates.best_sellers(ExtractSource(spark, source_dir).current)
