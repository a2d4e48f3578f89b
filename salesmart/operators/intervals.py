"""Range joins between days and the periods that cover them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    last_day,
    least,
)

from salesmart.functions.dates import month_start
from salesmart.operators.joins import lookup


def max_priority_per_day(
    days: DataFrame, periods: DataFrame, key_col: str
) -> DataFrame:
    """Return the maximum ``priority`` of the periods covering each key and ``day``. Uncovered days are dropped.

    A period runs from ``first_day`` to ``last_day`` inclusive, and is open-ended if ``last_day`` is null. Periods are
    split at month boundaries and identical segments are aggregated before the join. A month has under 500 distinct
    segments, which bounds the matches per day even if a key has millions of overlapping periods.
    """
    days_by_month = days.groupBy(key_col, month_start("day").alias("month")).agg(
        collect_set("day").alias("days")
    )
    months = days_by_month.groupBy(key_col).agg(collect_list("month").alias("months"))
    covered_months = F.filter(
        "months",
        lambda month: month.between(
            month_start("first_day"), coalesce("last_day", month)
        ),
    )
    segments = (
        lookup(periods, months, key_col, skewed=True)
        .withColumn("month", explode(covered_months))
        .groupBy(
            key_col,
            "month",
            greatest("first_day", "month").alias("piece_start"),
            least("last_day", last_day("month")).alias("piece_end"),
        )
        .agg(F.max("priority").alias("priority"))
    )
    covered_days = F.filter(
        "days", lambda day: day.between(col("piece_start"), col("piece_end"))
    )
    return (
        lookup(segments, days_by_month, [key_col, "month"])
        .select(key_col, explode(covered_days).alias("day"), "priority")
        .groupBy(key_col, "day")
        .agg(F.max("priority").alias("priority"))
    )
