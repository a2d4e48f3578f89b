"""Cross-row data quality audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
    zeroifnull,
)

from salesmart.catalog import TableSpec
from salesmart.functions.keys import format_key
from salesmart.functions.money import (
    PRECISE_TOTAL_TYPE,
    subtract_totals,
    line_amount,
    coalesce_zero,
)
from salesmart.operators.running import add_preceding_aggregates

TOLERANCE = "0.01"


def find_daily_load_drift(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys for which daily loads, which miss late-arriving rows, differ from a full load."""
    row = struct(*[name for name in spec.columns if name not in spec.key])
    on_time_date = when(to_date("modifieddate") == col("data_date"), col("data_date"))
    latest_df = raw_df.groupBy(*spec.key).agg(
        max_by(row, "data_date").alias("full"), max_by(row, on_time_date).alias("daily")
    )
    return latest_df.filter(~col("full").eqNullSafe(col("daily"))).select(
        lit(spec.name).alias("table_name"),
        format_key(*spec.key).alias("row_key"),
        when(isnull("daily"), "missing").otherwise("different").alias("drift"),
        col("full.modifieddate").alias("full_modified"),
        col("daily.modifieddate").alias("daily_modified"),
    )


def find_unbalanced_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose header and lines do not reconcile to within a cent, each with its first failed check."""
    line_totals = lines.groupBy("salesorderid").agg(
        count("*").alias("lines"), F.sum(line_amount()).alias("amount")
    )
    orders = headers.withColumn("has_header", lit(True)).join(
        line_totals, "salesorderid", "full"
    )
    problem = (
        when(isnull("has_header"), "no_header")
        .when(isnull("lines"), "no_lines")
        .when(_exceeds_tolerance(col("subtotal"), col("amount")), "subtotal")
        .when(isnull("totaldue"), "no_total")
        .when(
            _exceeds_tolerance(
                col("totaldue"), col("subtotal") + col("taxamt") + col("freight")
            ),
            "total",
        )
    )
    return orders.select(
        "salesorderid",
        problem.alias("problem"),
        zeroifnull("lines").alias("line_count"),
        coalesce_zero("amount", PRECISE_TOTAL_TYPE).alias("line_total"),
        "subtotal",
        "totaldue",
    ).filter(isnotnull("problem"))


def find_assignment_conflicts(assignments: DataFrame) -> DataFrame:
    """Return territory assignments that overlap the salesperson's earlier assignments or start after a gap."""
    periods = assignments.select(
        "rowguid",
        "businessentityid",
        to_date("startdate").alias("start_day"),
        to_date("enddate").alias("end_day"),
    ).filter(
        "businessentityid IS NOT NULL AND start_day <= coalesce(end_day, start_day)"
    )
    coverage_df = add_preceding_aggregates(
        periods,
        order=["start_day", "rowguid"],
        group=["businessentityid"],
        maxima={"latest_end": col("end_day"), "still_open": isnull("end_day")},
    ).withColumn("covered_until", when(~col("still_open"), col("latest_end")))
    gap_days = datediff("start_day", "covered_until") - 1
    problem = when(col("still_open") | (gap_days < 0), "overlap").when(
        gap_days > 0, "gap"
    )
    return coverage_df.select(
        "rowguid",
        "businessentityid",
        "start_day",
        "covered_until",
        problem.alias("problem"),
        greatest(gap_days, lit(0)).alias("gap_days"),
    ).filter(isnotnull("problem"))


def _exceeds_tolerance(left: Column, right: Column) -> Column:
    return F.abs(subtract_totals(left, right)) > lit(TOLERANCE).cast(PRECISE_TOTAL_TYPE)
