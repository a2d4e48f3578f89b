"""Change data capture: diff two snapshots of a keyed table and apply the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from salesmart.operators.joins import anti_join


def diff(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """Return one row per changed key, with a ``change_type`` of 'insert', 'update' or 'delete'.

    Rows hold the new values, or the old values for a delete. The comparison is null-safe and skips the ``ignore``
    columns.
    """
    value_cols = [name for name in new.columns if name not in key_cols]
    joined = old.select(*key_cols, struct(*value_cols).alias("old")).join(
        new.select(*key_cols, struct(*value_cols).alias("new")), list(key_cols), "full"
    )
    before, after = (
        col(side).dropFields(*ignore) if ignore else col(side)
        for side in ("old", "new")
    )
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(before != after, "update")
    )
    return (
        joined.select(
            *key_cols,
            coalesce("new", "old").alias("row"),
            change_type.alias("change_type")
        )
        .filter(isnotnull("change_type"))
        .select(*key_cols, "row.*", "change_type")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the target with the changes from ``diff`` applied. The operation is idempotent."""
    upserts = changes.filter(col("change_type") != "delete").drop("change_type")
    return anti_join(target, changes.select(*key_cols)).unionByName(upserts)
