"""Lookup, semi and anti joins with optional skew handling."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: JoinType = "inner",
    skewed: bool = False,
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` and drop the lookup side's join keys.

    ``on`` lists columns that both sides share, or maps columns of ``df`` to those of ``lookup_df``. No join hints are
    applied. The default is a plain equi-join, through which Spark propagates filters and partitioning.

    Set ``skewed`` if one key may hold a large share of the rows, so that Spark can always split its partition. If
    many rows have a null key, ``spread_nulls_by`` names the columns to hash to distribute those rows across tasks.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    key_aliases = {right_col: f"_parent_{right_col}" for right_col in on.values()}
    conditions = []
    for left_col, right_col in on.items():
        left = f"`{left_col}`"
        right = f"`{key_aliases[right_col]}`"
        if spread_nulls_by or (skewed and how in ("inner", "left_semi")):
            conditions.append(f"{left} IS NOT NULL")
        if spread_nulls_by:
            left = f"coalesce({left}, xxhash64(`{'`, `'.join(spread_nulls_by)}`))"
        conditions.append(
            f"{_skew_join_key(left)} = {_skew_join_key(right)}"
            if skewed
            else f"{left} = {right}"
        )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values()) if how in ("inner", "left") else joined


def semi_join(df: DataFrame, keys: DataFrame, skewed: bool = False) -> DataFrame:
    """Return the rows with a match in ``keys``, joining on all of its columns."""
    return lookup(df, keys, keys.columns, "left_semi", skewed)


def anti_join(df: DataFrame, keys: DataFrame, skewed: bool = False) -> DataFrame:
    """Return the rows with no match in ``keys``, the complement of ``semi_join``."""
    return lookup(df, keys, keys.columns, "left_anti", skewed)


def _skew_join_key(key_expr: str) -> str:
    """Wrap a join key in a no-op expression so that Spark does not match it to any partitioning.

    Adaptive query execution splits a skewed partition only if neither of the join's shuffles is shared. If an
    aggregation before or after shares one, as when joining current headers to lines, a huge order lands in one task.
    """
    return f"greatest({key_expr}, {key_expr})"
