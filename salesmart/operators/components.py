"""Connected components by alternating star steps (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from salesmart.operators.joins import lookup
from salesmart.scratch import materialize, temporary_scratch_dir


def find_component_roots(
    pairs: DataFrame, src_col: str, dst_col: str, within: str | None = None
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest id in its component. Roots themselves have no row.

    The edge count never grows, and a chain converges in a logarithmic number of iterations. Neighbours are aggregated
    to a minimum and never collected, so nodes may have any degree. The result is materialized in a new scratch
    directory, or under ``within`` if given. Intermediate results are deleted.
    """
    edges = pairs.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with temporary_scratch_dir(pairs.sparkSession, "edges") as scratch_dir:
        edges = materialize(edges.filter("node != root").distinct(), scratch_dir)
        while not _is_star_forest(edges):
            edges = materialize(_small_star(_large_star(edges)), scratch_dir)
        return materialize(edges, within)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = lookup(
        edges, _min_neighbours(edges), {"root": "node"}, "left", skewed=True
    )
    return with_min.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    with_min = lookup(edges, _min_neighbours(edges), "node", skewed=True)
    return with_min.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").isEmpty()
