"""Sales reports: monthly growth and the top customers, products and salespeople.

The standard reports sum ``total_due`` over the order fact table. That column repeats the full order total on every
line, so a three-line order counts three times, and ``total_orders`` counts lines. To count each amount once, pass the
input through ``count_orders_once`` or ``use_line_amounts`` first. Even then, the figures cover only orders in the fact
table, which excludes online and unshipped orders; see ``analytics`` for figures that cover all orders.

Three of the reports need only line counts, not line-level attributes. They read the fact aggregated to order grain,
from ``summarize_orders`` or, without a built warehouse, from ``facts.order_summary``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from salesmart.concurrency import run_concurrently
from salesmart.functions.money import (
    TOTAL_TYPE,
    growth_pct,
    line_amount,
    rounded_mean,
    safe_divide,
    multiply_by_count,
)
from salesmart.operators.bitsets import bit_mask, word_index
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import rank_subset, top_n_per_group
from salesmart.scratch import materialize, temporary_scratch_dir
from salesmart.sources.tables import TableReader, TableStore
from salesmart.warehouse.facts import ORDER_COLUMNS

TOP_N = 10


def store_reports(read_table: TableReader, store: TableStore) -> dict[str, DataFrame]:
    """Overwrite the four report tables and return them keyed by name."""
    fact = read_table("fact_order")
    with temporary_scratch_dir(store.spark, "reports") as scratch_dir:
        orders = materialize(summarize_orders(fact), scratch_dir)
        builders = {
            "monthly_sales_growth": lambda: monthly_growth(orders, read_table),
            "top_customers": lambda: top_customers(orders, read_table),
            "top_products": lambda: top_products(fact, read_table),
            "top_salespeople": lambda: top_salespeople(orders, read_table),
        }
        return run_concurrently(
            store.spark, builders, lambda name: store.replace(name, builders[name]())
        )


def summarize_orders(fact: DataFrame) -> DataFrame:
    """Aggregate the order fact to one row per order, with counts of distinct ``lines`` and of ``fact_rows``."""
    # Each task packs an order's line IDs into a bitset, so the order columns are shuffled once for up to 64 lines.
    line_id = col("nk_sales_order_detail")
    bitset_counts = fact.groupBy(*ORDER_COLUMNS, word_index(line_id)).agg(
        bit_count(bit_or(bit_mask(line_id))).alias("lines"),
        count("*").alias("fact_rows"),
    )
    return bitset_counts.groupBy(*ORDER_COLUMNS).agg(
        zeroifnull(F.sum("lines")).alias("lines"), F.sum("fact_rows").alias("fact_rows")
    )


def count_orders_once(orders: DataFrame) -> DataFrame:
    """Set ``lines`` and ``fact_rows`` to 1 so that each order counts once regardless of its line count."""
    return orders.withColumns({"lines": lit(1), "fact_rows": lit(1)})


def use_line_amounts(fact: DataFrame) -> DataFrame:
    """Replace the order total in ``total_due`` with the line amount."""
    return fact.withColumn(
        "total_due", line_amount("order_qty", "unit_price", "unit_price_discount")
    )


def monthly_growth(orders: DataFrame, read_table: TableReader) -> DataFrame:
    """Return revenue per order month, newest first, with growth over the previous month that had sales."""
    monthly_totals = (
        lookup(orders, read_table("dim_date"), {"order_date": "date_id"})
        .groupBy("year_actual", "month_actual")
        .agg(_revenue().alias("total_revenue"), F.sum("lines").alias("total_orders"))
    )
    revenue = col("total_revenue")
    return (
        monthly_totals.withColumn(
            "avg_order_value", safe_divide(revenue, col("total_orders"))
        )
        .withColumn(
            "prev_month_revenue",
            lag(revenue).over(Window.orderBy("year_actual", "month_actual")),
        )
        .withColumn(
            "revenue_growth_pct", growth_pct(revenue, col("prev_month_revenue"))
        )
        .orderBy(desc("year_actual"), desc("month_actual"))
    )


def top_customers(
    orders: DataFrame, read_table: TableReader, limit: int = TOP_N
) -> DataFrame:
    """Return the top customers by total spend. Null name parts are treated as empty strings."""
    spend = orders.groupBy("customer_id").agg(
        F.sum("lines").alias("total_orders"), _revenue().alias("total_spent")
    )
    name_parts = [
        coalesce(part, lit("")) for part in ("first_name", "middle_name", "last_name")
    ]
    names = read_table("dim_customer").select(
        "customer_id", concat_ws(" ", *name_parts).alias("customer_name")
    )
    return _leaderboard(
        spend, names, "customer_id", "total_spent", "customer_rank", limit
    )


def top_salespeople(
    orders: DataFrame, read_table: TableReader, limit: int = TOP_N
) -> DataFrame:
    """Return the top salespeople by total sales, with their assigned territory rather than that of their orders."""
    rows_with_total = F.sum(when(isnotnull("total_due"), col("fact_rows")))
    sales = orders.groupBy("sales_person_id").agg(
        F.sum("lines").alias("total_orders"),
        _revenue().alias("total_sales"),
        rounded_mean(_revenue(), rows_with_total).alias("avg_sales_per_order"),
    )
    territories = read_table("dim_sales_territory").select(
        "sales_territory_id", col("name").alias("territory_name")
    )
    salespeople = lookup(
        read_table("dim_sales_person"), territories, "sales_territory_id", "left"
    ).select(
        "sales_person_id",
        col("first_name").alias("sales_person_name"),
        "territory_name",
    )
    return _leaderboard(
        sales, salespeople, "sales_person_id", "total_sales", "sales_rank", limit
    )


def top_products(
    fact: DataFrame, read_table: TableReader, limit: int = TOP_N
) -> DataFrame:
    """Return the top products by revenue, ranked among all products by revenue and by units sold.

    Each fact row counts once per version of its product, under that version's name. Totals are multiplied by the
    version count, which is equivalent to joining the fact to every version.
    """
    sales = fact.groupBy("product_id").agg(
        F.sum("order_qty").alias("units"), F.sum("total_due").alias("due")
    )
    revenue = multiply_by_count(
        col("due"), col("versions"), fact.schema["total_due"].dataType.scale
    )
    names = (
        read_table("dim_product")
        .groupBy("nk_product", "product_id", "name")
        .agg(count("*").alias("versions"))
    )
    totals = materialize(
        sales.join(names, "product_id").select(
            "product_id",
            col("name").alias("product_name"),
            (col("units") * col("versions")).alias("total_units_sold"),
            revenue.alias("total_revenue"),
        )
    )
    tie_break = ["product_id", "product_name"]
    top_df = top_n_per_group(totals, limit, "total_revenue", "revenue_rank", tie_break)
    ranked_df = rank_subset(top_df, totals, "total_units_sold", "sales_rank")
    return ranked_df.orderBy("revenue_rank", *tie_break).limit(limit)


def _leaderboard(
    totals: DataFrame,
    names: DataFrame,
    key: str,
    metric: str,
    rank_col: str,
    limit: int,
) -> DataFrame:
    """Return the top rows by ``metric`` in rank order, joining names to those rows only."""
    top_df = top_n_per_group(totals, limit, metric, rank_col, tie_break=[key])
    return names.join(broadcast(top_df), key).orderBy(rank_col, key).limit(limit)


def _revenue() -> Column:
    return F.sum(col("total_due") * col("fact_rows")).cast(TOTAL_TYPE)
