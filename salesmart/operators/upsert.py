"""Batch upserts into a keyed table. Each operator returns the table's new state and never deletes keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from salesmart.operators.joins import lookup, semi_join, anti_join


class BatchKeyError(ValueError):
    """Raised when a batch has duplicate or null keys, which make the upsert ambiguous."""


@dataclass(frozen=True)
class UpsertCounts:
    inserted: int
    updated: int
    table_rows: int


def preview_upsert(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> UpsertCounts:
    """Compute the row counts for ``upsert`` from the keys alone. Raise ``BatchKeyError`` on duplicate or null keys."""
    per_key = _group_with_existing(
        batch.select(*key_cols, lit(1).alias("_offered")), target, key_cols
    )
    has_null = " OR ".join(f"`{name}` IS NULL" for name in key_cols)
    stats = (
        per_key.agg(
            count("_offered").alias("_offered"), count("_stored").alias("_stored")
        )
        .selectExpr(
            f"count_if(_offered > 1 OR {has_null}) AS unfit",
            "count_if(_stored = 0) AS inserted",
            "count_if(_stored > 0) AS updated",
            "coalesce(sum(1 - _stored), 0) AS growth",
        )
        .withColumn("rows_before", target.groupBy().count().scalar())
        .first()
    )
    if stats.unfit:
        raise BatchKeyError(
            f"{stats.unfit} value(s) of ({', '.join(key_cols)}) repeat in the batch or hold a null"
        )
    return UpsertCounts(stats.inserted, stats.updated, stats.rows_before + stats.growth)


def preview_upsert_batches(
    target: DataFrame,
    incoming: DataFrame,
    key_cols: Sequence[str],
    batch_ids: Sequence[str],
) -> dict[str, UpsertCounts]:
    """Compute the upsert counts for each of ``batch_ids``, as if the batches were applied in id order.

    ``incoming`` must have a ``batch`` column holding the batch id, and at most one row per key and batch.
    """
    insert_counts = (
        _group_with_existing(incoming.select(*key_cols, "batch"), target, key_cols)
        .agg(F.min("batch").alias("batch"), count("_stored").alias("_stored"))
        .groupBy("batch")
        .agg(
            expr("count_if(_stored = 0) AS inserted"),
            expr("sum(1 - _stored) AS growth"),
        )
    )
    per_batch = (
        incoming.groupBy("batch").count().join(insert_counts, "batch", "left").fillna(0)
    )
    stats_by_batch = {batch_id: stats for batch_id, *stats in per_batch.collect()}
    counts, table_rows = {}, target.count()
    for batch_id in sorted(batch_ids):
        batch_size, inserted, growth = stats_by_batch.get(batch_id, (0, 0, 0))
        table_rows += growth
        counts[batch_id] = UpsertCounts(inserted, batch_size - inserted, table_rows)
    return counts


def upsert(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    null_is_omitted: bool = False,
) -> DataFrame:
    """Insert the batch's new keys and overwrite the supplied columns of existing keys, including with null.

    A column missing from the batch keeps its existing value, or takes its ``on_insert`` default for a new key. With
    ``null_is_omitted``, null values also count as missing. The batch must pass ``preview_upsert``. If an unvalidated
    target has duplicates of a key, the batch row replaces them all and inherits their minimum values.
    """
    complete_rows = fill_missing_columns(
        batch, target, key_cols, on_insert, null_is_omitted
    ).select(target.columns)
    return anti_join(target, batch.select(*key_cols)).unionByName(complete_rows)


def fill_missing_columns(
    batch: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    on_insert: Mapping[str, Column] | None = None,
    null_is_omitted: bool = False,
) -> DataFrame:
    """Fill in the target columns that are missing from the batch, following the rules of ``upsert``."""
    supplied = set(batch.columns)
    to_fill = [
        name
        for name in target.columns
        if name not in key_cols and (null_is_omitted or name not in supplied)
    ]
    if not to_fill:
        return batch

    def fill(name: str) -> Column:
        fallback = when(isnotnull("_stored"), col("_stored")[name]).otherwise(
            (on_insert or {}).get(name)
        )
        return coalesce(name, fallback) if name in supplied else fallback

    existing_values = struct(*[F.min(name).alias(name) for name in to_fill]).alias(
        "_stored"
    )
    existing = (
        semi_join(target, batch.select(*key_cols))
        .groupBy(*key_cols)
        .agg(existing_values)
    )
    return (
        lookup(batch, existing, key_cols, "left")
        .withColumns({name: fill(name) for name in to_fill})
        .drop("_stored")
    )


def upsert_with_reducer(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert using ``reducer`` to combine the batch rows and matching target rows into one row per key.

    With a reducer such as latest version or earliest date, the upsert is idempotent and independent of batch order.
    """
    batch_keys = batch.select(*key_cols).distinct()
    return anti_join(target, batch_keys).unionByName(
        reducer(semi_join(target, batch_keys).unionByName(batch))
    )


def upsert_unless_stale(
    target: DataFrame | None,
    incoming: DataFrame,
    key_cols: Sequence[str],
    version: str,
    arrival: str,
) -> DataFrame:
    """Upsert rows in ``arrival`` order, rejecting any whose ``version`` is lower than the stored version.

    The result has the columns of ``incoming`` except ``arrival``, plus a per-key count of rejected rows in
    ``refused_versions``. Rows with the same key and arrival are duplicates. Each key shuffles only one row and its
    distinct arrivals, which are bounded by the number of deliveries.
    """
    value_cols = [name for name in incoming.columns if name not in (*key_cols, arrival)]
    candidates = incoming.withColumn("refused_versions", lit(0).cast("long"))
    if target is not None:
        candidates = candidates.unionByName(target, allowMissingColumns=True)
    # Existing rows have a null arrival, so they sort first.
    per_key = candidates.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(version, arrival)).alias("_winner"),
        sort_array(collect_set(struct(arrival, version)))[version].alias("_versions"),
        F.sum("refused_versions").alias("_refused_before"),
    )
    rejected_count = col("_refused_before") + _count_stale_versions(col("_versions"))
    return per_key.select(
        *key_cols, "_winner.*", rejected_count.alias("refused_versions")
    )


def _count_stale_versions(versions: Column) -> Column:
    """Count the array elements that are lower than an earlier element."""

    def accumulate(acc: Column, version: Column) -> Column:
        stale_count = acc["setbacks"] + when(version < acc["highest"], 1).otherwise(0)
        return struct(
            greatest(acc["highest"], version).alias("highest"),
            stale_count.alias("setbacks"),
        )

    initial = struct(versions[0].alias("highest"), lit(0).alias("setbacks"))
    return aggregate(versions, initial, accumulate)["setbacks"]


def _group_with_existing(
    incoming: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> GroupedData:
    """Group the incoming rows by key, together with a ``_stored`` marker row for each matching target row."""
    existing = semi_join(
        target.select(*key_cols, lit(1).alias("_stored")), incoming.select(*key_cols)
    )
    return incoming.unionByName(existing, allowMissingColumns=True).groupBy(*key_cols)
