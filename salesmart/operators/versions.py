"""Deduplication and as-of lookups for versioned rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    desc,
    first,
    isnotnull,
    isnull,
    last,
    row_number,
    struct,
)


def latest(df: DataFrame, key_cols: Sequence[str], *order_cols: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_cols`` values.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits one row per key, so keys
    with many versions or duplicates do not cause skew, and unused columns are still pruned.
    """
    newest_first = Window.partitionBy(*key_cols).orderBy(
        *[desc(name) for name in order_cols]
    )
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def value_as_of(
    df: DataFrame, changes: DataFrame, key_col: str, day_col: str, value_col: str
) -> DataFrame:
    """As-of join: add to each row of ``df`` the ``value_col`` in effect for its key on its day.

    A change takes effect on its own ``day_col``. Days before a key's first change are backfilled with that first
    value, and keys with no changes are dropped. Both inputs must be unique on key and day, so that a key's window is
    bounded by the number of calendar days regardless of its sales volume.
    """
    events = changes.select(
        key_col, day_col, struct(value_col).alias("_change")
    ).unionByName(df, allowMissingColumns=True)
    window = Window.partitionBy(key_col).orderBy(day_col, isnull("_change"))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_value = coalesce(
        last("_change", ignorenulls=True).over(running_window),
        first("_change", ignorenulls=True).over(full_window),
    )
    return (
        events.withColumn("_in_force", effective_value)
        .filter(isnull("_change") & isnotnull("_in_force"))
        .select(*df.columns, f"_in_force.{value_col}")
    )
