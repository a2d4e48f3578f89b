"""Ranking without sorting a whole group in one task.

Values rank in descending order, and ties share a rank and leave a gap. Grouping columns must not contain nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_first,
    explode,
    isnull,
    rank,
    struct,
    zeroifnull,
)

from salesmart.operators.joins import lookup
from salesmart.operators.running import add_preceding_aggregates
from salesmart.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    limit: int,
    by: str,
    rank_col: str,
    tie_break: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``limit`` rows, ranked. Nulls rank first, and ``tie_break`` resolves ties at the cutoff.

    A rank depends only on the preceding rows, so each task applies the limit first and only the top rows are ranked.
    """
    order = [desc_nulls_first(by), *map(asc_nulls_first, tie_break)]
    if group:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        top_rows = (
            df.withColumn("_place", row_number)
            .filter(col("_place") <= limit)
            .drop("_place")
        )
    else:
        top_rows = df.orderBy(*order).limit(limit)
    return top_rows.withColumn(
        rank_col, rank().over(Window.partitionBy(*group).orderBy(order[0])).cast("long")
    )


def rank_subset(
    subset: DataFrame,
    population: DataFrame,
    by: str,
    rank_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Rank a small ``subset`` of each group against the full ``population`` it was selected from.

    The population is never sorted: ranks come from counting the rows above each subset value. Nulls rank first.
    """
    scored = subset.withColumn("_mark", _null_as_greatest(by))
    scores = scored.groupBy(*group).agg(collect_set("_mark").alias("_marks"))
    joined = (
        lookup(population, scores, group, skewed=True)
        if group
        else population.withColumn("_marks", scores.scalar())
    )
    higher_counts = (
        joined.select(
            *group,
            explode(
                F.filter("_marks", lambda score: _null_as_greatest(by) > score)
            ).alias("_mark")
        )
        .groupBy(*group, "_mark")
        .agg(count("*").alias("_ahead"))
    )
    ranked = scored.join(higher_counts, [*group, "_mark"], "left")
    return ranked.select(*subset.columns, (zeroifnull("_ahead") + 1).alias(rank_col))


def rank_all(
    df: DataFrame,
    by: str,
    rank_col: str,
    group: Sequence[str] = (),
    running_total: str | None = None,
) -> DataFrame:
    """Rank every row of each group by a non-null column.

    ``running_total`` names an output column for the sum of ``by`` over the rows that rank at least as high. Ties are
    aggregated into one row before sorting, so a very frequent value does not cause skew.
    """
    df = materialize(df)
    value_totals = df.groupBy(*group, by).agg(
        count("*").alias("_rows"), F.sum(by).alias("_sum")
    )
    sums = {"_rows_ahead": col("_rows"), "_sum_ahead": col("_sum")}
    output_cols = [(col("_rows_ahead") + 1).alias(rank_col)]
    if running_total:
        output_cols.append((col("_sum_ahead") + col("_sum")).alias(running_total))
    ranked = add_preceding_aggregates(value_totals, [desc(by)], group, sums).select(
        *group, by, *output_cols
    )
    return lookup(df, ranked, [*group, by], skewed=True)


def _null_as_greatest(column: str) -> Column:
    """Return a sort key in which null compares greater than any other value."""
    return struct(isnull(column).alias("is_null"), col(column).alias("value"))
