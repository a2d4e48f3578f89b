"""Product analytics: rankings, growth, margins, offer performance, market basket analysis and cart conversion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    year,
)

from salesmart.functions.dates import month_start
from salesmart.functions.money import (
    PRECISE_TOTAL_TYPE,
    TOTAL_TYPE,
    subtract_totals,
    discount_amount,
    gross_amount,
    growth_pct,
    line_amount,
    coalesce_zero,
    safe_divide,
    total,
)
from salesmart.operators.baskets import find_frequent_pairs
from salesmart.operators.joins import lookup
from salesmart.operators.ranking import rank_subset, top_n_per_group
from salesmart.operators.versions import value_as_of
from salesmart.scratch import materialize, temporary_scratch_dir
from salesmart.sources.tables import TableReader
from salesmart.warehouse.facts import find_hot_order_keys


def top_by_territory(staged: TableReader, limit: int = 10) -> DataFrame:
    """Return the top products by line revenue for each territory and year.

    The revenue and unit ranks are relative to all products sold in that territory and year.
    """
    group_cols = ["territoryid", "order_year"]
    totals = materialize(
        _join_lines_to_headers(staged)
        .filter(isnotnull("territoryid"))
        .groupBy("territoryid", year("order_day").alias("order_year"), "productid")
        .agg(F.sum(line_amount()).alias("revenue"), F.sum("orderqty").alias("units"))
    )
    top_products = top_n_per_group(
        totals, limit, "revenue", "revenue_rank", ["productid"], group_cols
    )
    ranked = rank_subset(top_products, totals, "units", "units_rank", group_cols)
    product_names = staged("product").select(
        "productid", col("name").alias("product_name")
    )
    return lookup(ranked, product_names, "productid", "left").select(
        *group_cols,
        "productid",
        "product_name",
        "revenue",
        "units",
        "revenue_rank",
        "units_rank"
    )


def monthly_growth(staged: TableReader) -> DataFrame:
    """Compute monthly revenue per product, with growth relative to its previous month with sales."""
    monthly_totals = (
        _join_lines_to_headers(staged)
        .groupBy("productid", month_start("order_day").alias("month_start"))
        .agg(
            count_distinct("salesorderid").alias("order_count"),
            F.sum(line_amount()).alias("revenue"),
        )
    )
    product_window = Window.partitionBy("productid").orderBy("month_start")
    return monthly_totals.select(
        "*",
        lag("month_start").over(product_window).alias("prev_month"),
        growth_pct(col("revenue"), lag("revenue").over(product_window)).alias(
            "growth_pct"
        ),
    )


def yearly_margin(staged: TableReader, product_versions: DataFrame) -> DataFrame:
    """Compute yearly margin per product, using an as-of join to the latest cost known before each order date."""
    daily_sales = (
        _join_lines_to_headers(staged)
        .groupBy("productid", "order_day")
        .agg(F.sum("orderqty").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    costs = product_versions.withColumn("order_day", date_add("data_date", 1))
    return (
        value_as_of(daily_sales, costs, "productid", "order_day", "standardcost")
        .groupBy("productid", year("order_day").alias("order_year"))
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum(col("units") * col("standardcost"))
            .cast(TOTAL_TYPE)
            .alias("total_cost"),
        )
        .withColumn("margin", subtract_totals(col("revenue"), col("total_cost")))
    )


def offer_performance(staged: TableReader) -> DataFrame:
    """Aggregate sales and discounts per special offer, and count the order lines that violate its terms."""
    keys = ["specialofferid", "productid"]
    offers = staged("specialoffer").select(
        "specialofferid", "startdate", "enddate", "minqty", "maxqty"
    )
    eligible = (
        staged("specialofferproduct")
        .select(*keys, lit(True).alias("listed"))
        .distinct()
    )
    lines = lookup(
        lookup(_join_lines_to_headers(staged), offers, "specialofferid"),
        eligible,
        keys,
        "left",
        skewed=True,
    )
    day = col("order_day")
    quantity = col("orderqty")
    offer_metrics = lines.groupBy("specialofferid").agg(
        count("*").alias("line_count"),
        count_distinct("customerid").alias("customers"),
        total(gross_amount()).alias("gross_amount"),
        coalesce_zero(F.sum(discount_amount()), PRECISE_TOTAL_TYPE).alias(
            "discount_amount"
        ),
        count_if((day < to_date("startdate")) | (day > to_date("enddate"))).alias(
            "outside_dates"
        ),
        count_if((quantity < col("minqty")) | (quantity > col("maxqty"))).alias(
            "outside_quantity"
        ),
        count_if(isnull("listed")).alias("unlisted_product"),
    )
    return (
        offers.select("specialofferid")
        .join(offer_metrics, "specialofferid", "left")
        .fillna(0)
    )


def frequent_product_pairs(staged: TableReader, min_orders: int = 3) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders and compute their lift."""
    lines = staged("salesorderdetail").select("salesorderid", "productid")
    with temporary_scratch_dir(lines.sparkSession, "baskets") as scratch_dir:
        basket_items = materialize(lines.toDF("basket", "item").distinct(), scratch_dir)
        total_orders = float(basket_items.agg(count_distinct("basket")).first()[0])
        pairs = materialize(
            find_frequent_pairs(basket_items, min_orders, within=scratch_dir)
        )
    return pairs.select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("orders_both"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (
            col("shared")
            * total_orders
            / (col("baskets_a").cast("double") * col("baskets_b"))
        ).alias("lift"),
    )


def cart_conversion(staged: TableReader, cart_items: DataFrame) -> DataFrame:
    """Compare units added to carts with units ordered, for each product and month with cart activity."""
    keys = ["productid", "month_start"]
    cart_totals = (
        cart_items.withColumn("month_start", month_start("datecreated"))
        .groupBy(*keys)
        .agg(
            count_distinct("shoppingcartid").alias("carts"),
            F.sum("quantity").alias("units_carted"),
        )
    )
    order_totals = (
        _join_lines_to_headers(staged)
        .withColumn("month_start", month_start("order_day"))
        .groupBy(*keys)
        .agg(F.sum("orderqty").alias("units_ordered"))
    )
    joined = cart_totals.join(order_totals, keys, "left").fillna(0)
    return joined.withColumn(
        "ordered_per_carted", safe_divide(col("units_ordered"), col("units_carted"))
    )


def _join_lines_to_headers(staged: TableReader) -> DataFrame:
    """Inner join order lines to their headers to add the order date, customer and territory."""
    orders = staged("salesorderheader").select(
        "salesorderid",
        to_date("orderdate").alias("order_day"),
        "customerid",
        "territoryid",
    )
    return find_hot_order_keys(staged).lookup(staged("salesorderdetail"), orders)
