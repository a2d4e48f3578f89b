"""Running totals and row numbers over groups of any size.

A plain window sends each group to one task. Here the rows are range-partitioned, each partition is processed
independently, and only one summary row per partition is carried forward.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from salesmart.scratch import materialize

_SLICE = "_slice"


def add_preceding_aggregates(
    df: DataFrame,
    order: Sequence[Column | str],
    group: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    within: str | None = None,
) -> DataFrame:
    """Add named sums and maxima over the rows that precede each row in its group.

    ``order`` must be unique within a group. For a group's first row, sums are zero and maxima are null. The result
    reads partitions materialized in a new scratch directory, or under ``within`` if given.
    """
    sums, maxima = sums or {}, maxima or {}
    measures = {name: (F.sum, value) for name, value in sums.items()}
    measures |= {name: (F.max, value) for name, value in maxima.items()}
    # Range boundaries are sampled, so materialize the partitions to make both passes see the same ones.
    partitioned = materialize(
        df.repartitionByRange(*group, *order).withColumn(_SLICE, spark_partition_id()),
        within,
    )
    join_key = struct(_SLICE, *group)

    prior_partitions = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        partitioned.groupBy(_SLICE, *group)
        .agg(*[agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()])
        .select(
            join_key.alias("_place"),
            count("*").over(prior_partitions).alias("_earlier"),
            *[
                agg_fn(name).over(prior_partitions).alias(f"_carried_{name}")
                for name, (agg_fn, _) in measures.items()
            ],
        )
        .filter("_earlier > 0")
    )

    prior_rows = (
        Window.partitionBy(_SLICE, *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = [
        (
            zeroifnull(F.sum(value).over(prior_rows)) + zeroifnull(f"_carried_{name}")
        ).alias(name)
        for name, value in sums.items()
    ] + [
        greatest(F.max(value).over(prior_rows), f"_carried_{name}").alias(name)
        for name, value in maxima.items()
    ]
    # Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
    return partitioned.join(
        broadcast(carryover), join_key == col("_place"), "left"
    ).select(*df.columns, *totals)


def add_row_numbers(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    first: int = 1,
    within: str | None = None,
) -> DataFrame:
    """Number the rows consecutively in ``order``, starting from ``first``, using a single shuffle."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {_SLICE: spark_partition_id(), name: monotonically_increasing_id()}
    partitioned = materialize(sorted_df.withColumns(position_cols), within)
    partition_stats = partitioned.groupBy(_SLICE).agg(
        count("*").alias("size"), F.min(name).alias("start")
    )
    rows_before = F.sum("size").over(Window.orderBy(_SLICE)) - col("size")
    # Safe to broadcast: one row per partition.
    offsets = broadcast(
        partition_stats.select(
            _SLICE, (rows_before + first - col("start")).alias("_shift")
        )
    )
    return (
        partitioned.join(offsets, _SLICE)
        .withColumn(name, col(name) + col("_shift"))
        .drop(_SLICE, "_shift")
    )
