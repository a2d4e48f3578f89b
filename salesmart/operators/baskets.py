"""Exact co-occurrence counts for item pairs in baskets.

This is an overlap join with a prefix filter (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data
Cleaning"). Two items that share n baskets must share one that is not among the n - 1 largest of either. Each item's
largest baskets are therefore excluded from candidate generation and used only to verify candidates from smaller
baskets. The cost of an order containing the whole catalogue stays linear in its number of lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from salesmart.operators.joins import lookup
from salesmart.scratch import materialize

TILE_ITEMS = 256


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    tile_items: int = TILE_ITEMS,
    within: str | None = None,
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must be unique on ``basket`` and ``item``, and is read several times. In the result, ``shared``
    counts the baskets containing both items, and ``baskets_a`` and ``baskets_b`` count those containing each item.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = lookup(basket_items, sizes, "basket", skewed=True).withColumn(
        "place", struct("size", "basket")
    )
    items = materialize(_find_frequent_items(with_sizes, min_support), within)
    entries = lookup(
        with_sizes.filter("size > 1"),
        items.select("item", "set_aside"),
        "item",
        skewed=True,
    )
    candidates = _count_pairs(
        entries.filter(~array_contains("set_aside", col("place"))), tile_items
    )

    for side in "ab":
        side_items = items.toDF(*[f"{name}_{side}" for name in items.columns])
        candidates = lookup(candidates, side_items, f"item_{side}", skewed=True)
    # Every shared basket not yet counted was excluded by the item with the lower prefix cutoff.
    a_has_lower_cutoff = array_min("set_aside_a") <= array_min("set_aside_b")
    uncounted = when(a_has_lower_cutoff, col("set_aside_a")).otherwise(
        col("set_aside_b")
    )
    pair_cols = ["item_a", "item_b", "baskets_a", "baskets_b"]
    probes = candidates.select(
        *pair_cols,
        "proposed",
        when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a")).alias("item"),
        explode_outer(uncounted["basket"]).alias("basket"),
    )
    return (
        lookup(
            probes,
            basket_items.withColumn("confirmed", lit(True)),
            ["basket", "item"],
            "left",
            skewed=True,
        )
        .groupBy(*pair_cols)
        .agg((F.max("proposed") + count("confirmed")).alias("shared"))
        .filter(col("shared") >= min_support)
    )


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the items that meet ``min_support``, each with the largest baskets that the prefix filter excludes."""
    counts = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    largest_baskets = (
        basket_items.withColumn(
            "nth", row_number().over(Window.partitionBy("item").orderBy(desc("place")))
        )
        .filter(col("nth") <= min_support)
        .groupBy("item")
        .agg(
            collect_list(when(col("nth") < min_support, col("place"))).alias(
                "set_aside"
            )
        )
    )
    return counts.join(largest_baskets, "item")


def _count_pairs(entries: DataFrame, tile_items: int) -> DataFrame:
    """Count candidate pairs. Large baskets are split into tiles so that tile pairs can be processed in parallel."""
    tiles = (
        entries.withColumn("tiles", ceil(col("size") / tile_items))
        .groupBy("basket", "tiles", pmod(xxhash64("item"), col("tiles")).alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    left_tiles = tiles.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    right_tiles = left_tiles.select(
        "basket",
        col("partner").alias("tile"),
        col("tile").alias("partner"),
        col("items").alias("others"),
    )

    def is_after_item_a(item: Column) -> Column:
        return item > col("item_a")

    return (
        left_tiles.hint("shuffle_merge")
        .join(right_tiles, ["basket", "tile", "partner"])
        .select(explode("items").alias("item_a"), "others")
        .select("item_a", explode(F.filter("others", is_after_item_a)).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("proposed"))
    )
