"""Order analytics: revenue and fulfilment by month, territory, currency and sales reason."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
    zeroifnull,
)

from salesmart.functions.dates import month_index, month_start
from salesmart.functions.money import (
    TOTAL_TYPE,
    convert_currency,
    growth_pct,
    coalesce_zero,
    safe_divide,
    total,
)
from salesmart.operators.joins import lookup
from salesmart.sources.tables import TableReader
from salesmart.warehouse.calendar import days

UNKNOWN = "unknown"
# Terminal statuses for orders that never ship: rejected and cancelled.
ABANDONED_STATUSES = (4, 6)


def monthly_sales(staged: TableReader) -> DataFrame:
    """Aggregate orders, customers and revenue per calendar month, with month-over-month and year-over-year growth."""
    monthly_totals = (
        staged("salesorderheader")
        .groupBy(month_start("orderdate").alias("month"))
        .agg(
            count("*").alias("total_orders"),
            count_distinct("customerid").alias("customers"),
            total("totaldue").alias("total_revenue"),
        )
    )
    revenue = col("total_revenue")

    def lag_revenue(months: int) -> Column:
        return F.max(revenue).over(
            Window.orderBy(month_index("month")).rangeBetween(-months, -months)
        )

    return monthly_totals.select(
        year("month").alias("year_actual"),
        month("month").alias("month_actual"),
        "total_orders",
        "customers",
        revenue,
        safe_divide(revenue, col("total_orders")).alias("avg_order_value"),
        F.sum(revenue)
        .over(Window.partitionBy(year("month")).orderBy("month"))
        .alias("year_to_date"),
        growth_pct(revenue, lag_revenue(1)).alias("month_growth_pct"),
        growth_pct(revenue, lag_revenue(12)).alias("year_growth_pct"),
    )


def territory_rollup(staged: TableReader) -> DataFrame:
    """Aggregate yearly orders, distinct customers and revenue by territory, with country, group and overall totals."""
    per_customer = (
        staged("salesorderheader")
        .groupBy(year("orderdate").alias("order_year"), "territoryid", "customerid")
        .agg(count("*").alias("orders"), F.sum("totaldue").alias("due"))
    )
    territories = staged("salesterritory").select(
        "territoryid",
        coalesce("territorygroup", lit(UNKNOWN)).alias("territory_group"),
        coalesce("countryregioncode", lit(UNKNOWN)).alias("country"),
    )
    rollup_cols = ["order_year", "territory_group", "country", "territoryid"]
    level = lit(["territory", "country", "group", "all"])[bit_count(grouping_id())]
    return (
        lookup(per_customer, territories, "territoryid")
        .groupingSets([rollup_cols[:depth] for depth in (4, 3, 2, 1)], *rollup_cols)
        .agg(
            level.alias("rollup_level"),
            F.sum("orders").alias("order_count"),
            count_distinct("customerid").alias("customers"),
            total("due").alias("revenue"),
        )
        .select(
            "order_year",
            "rollup_level",
            *rollup_cols[1:],
            "order_count",
            "customers",
            "revenue"
        )
    )


def by_currency(staged: TableReader) -> DataFrame:
    """Aggregate monthly totals by target currency, converting each order at its own exchange rate.

    Orders without an exchange rate are grouped under 'none'.
    """
    per_rate = (
        staged("salesorderheader")
        .groupBy("currencyrateid", month_start("orderdate").alias("month_start"))
        .agg(count("*").alias("orders"), F.sum("totaldue").alias("due"))
    )
    return (
        lookup(per_rate, staged("currencyrate"), "currencyrateid", "left")
        .groupBy(
            coalesce("tocurrencycode", lit("none")).alias("currency_code"),
            "month_start",
        )
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("due").cast(TOTAL_TYPE).alias("base_total"),
            F.sum(convert_currency("due", "averagerate")).alias("converted_total"),
        )
    )


def by_reason(staged: TableReader) -> DataFrame:
    """Aggregate yearly orders and revenue by sales reason type.

    ``revenue`` counts an order in full under each of its reason types. ``allocated_revenue`` splits it equally among
    its reasons, so it is additive across types.
    """
    types = staged("salesreason").select(
        "salesreasonid", coalesce("reasontype", lit(UNKNOWN)).alias("reason_type")
    )
    allocations = (
        lookup(staged("salesorderheadersalesreason"), types, "salesreasonid")
        .groupBy("salesorderid", "reason_type")
        .count()
        .withColumn(
            "share",
            col("count") / F.sum("count").over(Window.partitionBy("salesorderid")),
        )
    )
    return (
        allocations.join(staged("salesorderheader"), "salesorderid")
        .groupBy("reason_type", year("orderdate").alias("order_year"))
        .agg(
            count("*").alias("order_count"),
            total("totaldue").alias("revenue"),
            coalesce_zero(F.sum(col("totaldue") * col("share")), "double").alias(
                "allocated_revenue"
            ),
        )
    )


def lead_times(staged: TableReader) -> DataFrame:
    """Compute order-to-shipment lead times in days, by ship method and month.

    The quantiles are exact. They are computed from a histogram of lead times, which avoids sorting individual orders.
    """
    lead_days = datediff("shipdate", "orderdate")
    group_cols = ["shipmethodid", "month_start"]
    histogram = (
        staged("salesorderheader")
        .withColumns(
            {
                "month_start": month_start("orderdate"),
                "days": when(lead_days >= 0, lead_days),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(
            count("*").alias("orders"),
            count("days").alias("shipped"),
            count_if(isnotnull("days") & (datediff("shipdate", "duedate") > 0)).alias(
                "late"
            ),
        )
        .withColumn(
            "within",
            F.sum("shipped").over(Window.partitionBy(*group_cols).orderBy("days")),
        )
        .withColumn(
            "all_shipped", F.sum("shipped").over(Window.partitionBy(*group_cols))
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("within") * 100 >= col("all_shipped") * percent, col("days"))
        )

    return histogram.groupBy(*group_cols).agg(
        F.sum("orders").alias("order_count"),
        F.sum("shipped").alias("shipped_orders"),
        F.sum("late").alias("late_orders"),
        safe_divide(F.sum(col("days") * col("shipped")), F.sum("shipped")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
    )


def daily_backlog(
    header_versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build daily point-in-time snapshots of open and overdue orders.

    Each open order version emits a positive delta when it appears and a negative one when it is superseded. A running
    sum over the calendar gives the daily totals without exploding each order into one row per open day.
    """
    replaced_on = lead("data_date").over(
        Window.partitionBy("salesorderid").orderBy("data_date")
    )
    open_versions = header_versions.withColumn("replaced_on", replaced_on).filter(
        isnull("shipdate") & ~col("status").isin(*ABANDONED_STATUSES)
    )
    overdue_from = least(
        greatest("data_date", date_add(to_date("duedate"), 1)), "replaced_on"
    )

    def delta(day: Column, opened: int, overdue: int) -> Column:
        return struct(
            day.alias("day"), lit(opened).alias("opened"), lit(overdue).alias("overdue")
        )

    deltas = array(
        delta(col("data_date"), 1, 0),
        delta(overdue_from, 0, 1),
        delta(col("replaced_on"), -1, -1),
    )
    daily_deltas = (
        open_versions.select("totaldue", inline(deltas))
        .filter(col("day") <= end_date)
        .groupBy(greatest("day", lit(start_date)).alias("snapshot_date"))
        .agg(
            F.sum("opened").alias("opened"),
            F.sum(col("opened") * col("totaldue")).alias("value"),
            F.sum("overdue").alias("overdue"),
        )
    )
    cumulative_window = Window.orderBy("snapshot_date")
    calendar = days(header_versions.sparkSession, start_date, end_date, "snapshot_date")
    return calendar.join(daily_deltas, "snapshot_date", "left").select(
        "snapshot_date",
        zeroifnull(F.sum("opened").over(cumulative_window)).alias("open_orders"),
        coalesce_zero(F.sum("value").over(cumulative_window)).alias("open_value"),
        zeroifnull(F.sum("overdue").over(cumulative_window)).alias("overdue_orders"),
    )
