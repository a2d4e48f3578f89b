"""Forecast monthly orders per territory with a multiplicative model: level * trend * seasonality.

Small territories have too few orders to show a pattern, so trend and seasonality are pooled across territories.
Both use medians, so that a one-off spike is not extrapolated. The level is estimated per territory.
Months are weighted by order volume, so a few old, isolated orders affect neither trend nor seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from salesmart.functions.dates import month_index
from salesmart.scratch import materialize

MONTHS_PER_YEAR = 12
# Pseudo-count that shrinks trend and seasonality towards "no change". It matters only for sparse data.
PRIOR_ORDERS = 10
# The weight of a month with at least half of last year's monthly mean. Lower-volume months get proportionally less.
FULL_WEIGHT = 100


def forecast_orders(
    headers: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Forecast ``months`` months from ``first_month``, using only the orders placed before it.

    For comparison, the result includes actual orders and a baseline, the mean of the preceding twelve months.
    """
    offset = col("offset")
    monthly_orders = materialize(
        headers.filter(isnotnull("territoryid"))
        .groupBy(
            "territoryid",
            (month_index("orderdate") - month_index(lit(first_month))).alias("offset"),
        )
        .agg(count("*").alias("orders"))
    )
    history = monthly_orders.filter(offset < 0)
    last_year_orders = zeroifnull(
        F.sum(when(offset >= -MONTHS_PER_YEAR, col("orders")))
    )
    return (
        history.groupBy("territoryid")
        .agg((last_year_orders / MONTHS_PER_YEAR).alias("baseline_orders"))
        .withColumn("offset", explode(sequence(lit(0), lit(months - 1))))
        .join(_forecast_multipliers(history, months), "offset")
        .join(monthly_orders, ["territoryid", "offset"], "left")
        .select(
            "territoryid",
            add_months(lit(first_month), offset).alias("month_start"),
            zeroifnull("orders").alias("actual_orders"),
            "baseline_orders",
            (col("baseline_orders") * col("factor")).alias("forecast_orders"),
        )
    )


def _forecast_multipliers(history: DataFrame, months: int) -> DataFrame:
    """Return the expected orders for each forecast month as a multiple of last year's monthly mean.

    The calculation uses one row per calendar month. Future months have null ``orders``.
    """
    offset, orders = col("offset"), col("orders")
    calendar = history.agg(F.min(offset).alias("first")).select(
        explode(sequence("first", lit(months - 1))).alias("offset")
    )
    totals = calendar.join(
        history.groupBy(offset).agg(F.sum(orders).alias("orders")), "offset", "left"
    )
    global_window = Window.partitionBy()
    season_window = Window.partitionBy(pmod(offset, lit(MONTHS_PER_YEAR)))
    weight = col("weight")
    median_level = col("usual")
    mean = col("last_year_mean")

    def lag_one_year(value: Column) -> Column:
        return lag(value, MONTHS_PER_YEAR).over(Window.orderBy(offset))

    def last_year_mean(value: Column) -> Column:
        return (
            F.sum(when(offset.between(-MONTHS_PER_YEAR, -1), value)).over(global_window)
            / MONTHS_PER_YEAR
        )

    # Growth gets full weight only if there is a whole year of year-over-year comparisons.
    median_yoy_change = zeroifnull(
        percentile("change", 0.5, col("pair_weight")).over(global_window)
    )
    yoy_coverage = least(
        lit(1),
        F.sum("pair_weight").over(global_window) / (MONTHS_PER_YEAR * FULL_WEIGHT),
    )
    # Clamp the exponent to avoid double overflow or underflow for extreme dates such as the year 1.
    trend = exp(greatest(lit(-100), least(lit(100), col("growth") * offset)))
    season_orders = zeroifnull(F.sum(orders).over(season_window))
    seasonal_effect = zeroifnull(
        percentile("level", 0.5, weight).over(season_window) - median_level
    )
    expected = (
        median_level + seasonal_effect * season_orders / (season_orders + PRIOR_ORDERS)
    ) * trend
    # Shrink towards the mean if last year had months without orders. With no pattern, the forecast is the mean.
    confidence = F.pow(last_year_mean(weight) / FULL_WEIGHT, 2)
    return (
        totals.withColumn("orders", when(offset < 0, zeroifnull(orders)))
        .withColumn("last_year_mean", last_year_mean(orders))
        .withColumn(
            "weight",
            floor(
                FULL_WEIGHT * least(lit(1), zeroifnull(try_divide(orders * 2, mean)))
            ),
        )
        .withColumn(
            "change",
            log((orders + PRIOR_ORDERS) / (lag_one_year(orders) + PRIOR_ORDERS)),
        )
        .withColumn("pair_weight", least(weight, zeroifnull(lag_one_year(weight))))
        .withColumn("growth", median_yoy_change * yoy_coverage / MONTHS_PER_YEAR)
        .withColumn("level", orders / trend)
        .withColumn("usual", percentile("level", 0.5, weight).over(global_window))
        .withColumn(
            "factor", 1 + zeroifnull(confidence * (try_divide(expected, mean) - 1))
        )
        .filter(offset >= 0)
        .select("offset", "factor")
    )
