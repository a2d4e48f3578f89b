"""Aggregations that allow approximate results within stated error bounds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring_index,
    when,
    year,
)

from salesmart.functions.dates import month_start
from salesmart.operators.joins import lookup
from salesmart.sources.tables import TableReader

# 2^15 registers: at most 32 KB per sketch, and a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_customer_sketches(staged: TableReader) -> DataFrame:
    """Compute the order count and a HyperLogLog sketch of customer IDs for each month."""
    return (
        staged("salesorderheader")
        .groupBy(month_start("orderdate").alias("month_start"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customerid", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into order counts and approximate distinct customers per month, per year and overall."""
    date_str = col("month_start").cast("string")
    periods = array(
        substring_index(date_str, "-", 2), substring_index(date_str, "-", 1), lit("all")
    )
    return (
        sketches.withColumn("period_label", explode(periods))
        .groupBy("period_label")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def order_value_quantiles(staged: TableReader) -> DataFrame:
    """Estimate the median and upper quantiles of order value per territory and year using bounded-size sketches.

    The sketches store doubles, which lose precision on large amounts. A second pass recovers the exact order value
    that matches each estimate.
    """
    group_cols = ["territoryid", "order_year"]
    double_value = col("totaldue").cast("double")
    orders = staged("salesorderheader").select(
        "territoryid", year("orderdate").alias("order_year"), "totaldue"
    )
    orders = orders.dropna(subset=["territoryid", "totaldue"])
    estimates = percentile_approx(
        double_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    ).alias("estimates")
    matches = [
        when(double_value == col("estimates")[i], col("totaldue"))
        for i in range(len(QUANTILES))
    ]
    quantile_aggs = [
        F.min(value).alias(name) for value, name in zip(matches, QUANTILES, strict=True)
    ]
    with_estimates = lookup(
        orders, orders.groupBy(*group_cols).agg(estimates), group_cols, skewed=True
    )
    return with_estimates.groupBy(*group_cols).agg(
        count("*").alias("order_count"), *quantile_aggs
    )


def best_sellers(staged: TableReader, min_share: float = 0.005) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of all order lines.

    Counts are exact. Each task shuffles one partial count per product, which is cheap compared with scanning the
    lines, so a sketch would save very little.
    """
    counts = (
        staged("salesorderdetail")
        .groupBy("productid")
        .agg(count("*").alias("approx_lines"))
    )
    with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("approx_lines")).scalar()
    )
    return with_total.filter(col("approx_lines") >= col("total_lines") * min_share)
