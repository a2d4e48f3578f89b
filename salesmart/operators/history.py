"""SCD Type 2 history: one row for each period in which a key's tracked columns are unchanged.

Snapshots have one row per key and ``valid_from`` timestamp. The number of rows per key is therefore bounded by the
number of snapshot runs, and any number of runs can be merged in a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lag, lead, struct


def build_history(
    snapshots: DataFrame, key_cols: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return the snapshot rows that start a new version, with ``valid_to`` set to the start of the next version.

    Comparisons are null-safe. Changes to untracked columns appear only with the next tracked change, and a key
    deleted from the source keeps its open version.
    """
    window = Window.partitionBy(*key_cols).orderBy("valid_from")
    tracked_values = struct(*tracked)
    return (
        snapshots.withColumn(
            "_opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("_opens")
        .drop("_opens")
        .withColumn("valid_to", lead("valid_from").over(window))
    )


def merge_history(
    target: DataFrame,
    snapshots: DataFrame,
    key_cols: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Merge snapshots into a history table. Those no newer than a key's open version are ignored as replays."""
    is_open = isnull("valid_to")
    open_versions = (
        target.filter(is_open).drop("valid_to").withColumn("_opened", col("valid_from"))
    )
    candidates = open_versions.unionByName(snapshots, allowMissingColumns=True)
    without_replays = (
        candidates.withColumn(
            "_since", F.max("_opened").over(Window.partitionBy(*key_cols))
        )
        .filter(
            isnotnull("_opened")
            | isnull("_since")
            | (col("valid_from") > col("_since"))
        )
        .drop("_opened", "_since")
    )
    return target.filter(~is_open).unionByName(
        build_history(without_replays, key_cols, tracked)
    )
