"""Near-duplicate detection for embeddings, using lattice-based locality-sensitive hashing (LSH).

Identical vectors are collapsed into one node. Each node probes a few E8 cells in each hash table. Only node ids are
shuffled at first; vectors are joined in only for cells with collisions. Cosine similarities are then verified by matrix
multiplication, in tiles of bounded size. A pair is counted only in the first cell where it collides, so tasks return
link counts and a spanning forest, never the pairs. Larger inputs need more tables, so tables are searched a few at a
time, and only one pass uses disk space at once.

Dense clusters of near-duplicates skip pairwise comparison: vectors within half the threshold angle of the centroid form
a clique, whose link counts follow from its size. Only wider clusters take quadratic work, spread over many tasks.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.llm.arrays import component_labels, run_offsets, rebatch_by_group
from salesmart.llm.frames import stored, limit_arrow_batch_size, hash128
from salesmart.llm.lattice import LatticeHash
from salesmart.operators.components import find_component_roots
from salesmart.scratch import temporary_scratch_dir

_TILE_KEY = ["cell", "low_block", "high_block"]
_VECTORS_PER_BATCH = 2048
# Results are correct for any centroid; a sample of this size is enough to estimate a good one.
_CENTROID_SAMPLE_SIZE = 128
_ROUNDING_MARGIN = 1e-9


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.99,
    seed: int = 0,
    tile_vectors: int = 256,
    tables_per_pass: int = 10,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity is at least ``min_cosine``.

    Pairs below the threshold are never linked, and a pair exactly at it is found with probability ``recall``. For each
    input row, returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is the row's own).

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked. Neither are
    vectors of different dimensions. Duplicate rows are linked to each other, and ``component_id`` is null only if
    every id in the component is null.

    Lowering ``tables_per_pass`` uses less disk space and more Spark jobs, but never changes the result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1], and recall in (0, 1)")
    if tile_vectors < 1 or tables_per_pass < 1:
        raise ValueError("tile_vectors and tables_per_pass must be positive")
    limit_arrow_batch_size(embeddings.sparkSession)
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    rows = embeddings.select(
        "vec_id",
        vector.alias("vector"),
        when(is_valid, hash128(vector)).alias("digest"),
    )

    with temporary_scratch_dir(embeddings.sparkSession, "lattice") as scratch_dir:
        nodes = rows.filter("digest IS NOT NULL").groupBy("digest")
        nodes = nodes.agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("least"),
            count("*").alias("rows"),
        )
        nodes = stored(
            nodes.withColumn("node", monotonically_increasing_id()), scratch_dir
        )
        lattice = LatticeHash.plan(nodes.count(), min_cosine, recall, seed)
        partial_links = _search(
            nodes, lattice, min_cosine, tile_vectors, tables_per_pass, scratch_dir
        )

        link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
        labeled = nodes.join(link_counts, "node", "left").join(
            find_component_roots(partial_links, "node", "root", scratch_dir),
            "node",
            "left",
        )
        total_links = zeroifnull("links") + col("rows") - 1
        labeled = labeled.select(
            "digest",
            "least",
            total_links.alias("links"),
            coalesce("root", "node").alias("root"),
        )
        labeled = stored(labeled, scratch_dir)
        component_ids = stored(
            labeled.groupBy("root").agg(F.min("least").alias("name")), scratch_dir
        )

        # Invalid vectors never match, so derive their join key from the id to avoid skew on null keys.
        keyed = rows.select(
            "vec_id",
            coalesce("digest", hash128(lit("id"), col("vec_id"))).alias("digest"),
        )
        component_id = coalesce("name", "vec_id")
        return stored(
            keyed.join(labeled.join(component_ids, "root"), "digest", "left").select(
                "vec_id",
                zeroifnull("links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _search(
    nodes: DataFrame,
    lattice: LatticeHash,
    min_cosine: float,
    tile_vectors: int,
    tables_per_pass: int,
    within: str,
) -> DataFrame:
    """Search all hash tables, returning partial ``links`` counts for each node and a ``root`` it is connected to."""
    results = []
    for tables in np.array_split(
        np.arange(lattice.tables), math.ceil(lattice.tables / tables_per_pass)
    ):
        with temporary_scratch_dir(nodes.sparkSession, "cells") as scratch_dir:
            collisions = _find_cell_collisions(
                nodes, lattice, tables.tolist(), scratch_dir
            )
            if not results:
                # Dense clusters appear in every table, so later passes reuse the cliques from the first.
                cliques = _find_cliques(
                    collisions.filter(col("visitors") > tile_vectors),
                    nodes,
                    min_cosine,
                    within,
                )
                results.append(cliques.withColumnRenamed("clique", "root"))
            assignments = _assign_tiles(
                collisions.join(cliques, "node", "left"), tile_vectors, scratch_dir
            )
            results.append(
                stored(
                    _verified(assignments.join(nodes, "node"), lattice, min_cosine),
                    within,
                )
            )
    return reduce(DataFrame.unionByName, results)


def _find_cell_collisions(
    nodes: DataFrame, lattice: LatticeHash, tables: list[int], scratch_dir: str
) -> DataFrame:
    """Return the colliding (``cell``, ``node``) probes in ``tables``, with each cell's probe count as ``visitors``.

    A cell is included only if it has multiple probes and is the home cell of at least one node.
    """

    def probe_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            rows.slice(start, _VECTORS_PER_BATCH)
            for rows in batches
            for start in range(0, len(rows), _VECTORS_PER_BATCH)
        )
        for rows, vectors, norms in (
            group for batch in slices for group in _group_by_dimension(batch)
        ):
            unit_vectors = vectors / norms[:, None]
            cells = np.stack(
                [lattice.cells(unit_vectors, table) for table in tables], axis=1
            )
            is_home_cell = np.broadcast_to(np.arange(cells.shape[2]) == 0, cells.shape)
            node_ids = np.repeat(rows["node"].to_numpy(), cells[0].size)
            yield pa.record_batch(
                {
                    "cell": cells.ravel(),
                    "node": node_ids,
                    "at_home": is_home_cell.ravel(),
                }
            )

    probes = stored(
        nodes.select("node", "vector").mapInArrow(
            probe_cells, "cell long, node long, at_home boolean"
        ),
        scratch_dir,
    )
    cells = probes.groupBy("cell").agg(
        count("*").alias("visitors"), bool_or("at_home").alias("inhabited")
    )
    # Materialize aggregates before joining them back, so that Spark can split skewed cells.
    cells = stored(cells.filter("inhabited AND visitors > 1"), scratch_dir)
    return stored(
        probes.join(cells, "cell").select("cell", "node", "visitors"), scratch_dir
    )


def _find_cliques(
    dense_probes: DataFrame, nodes: DataFrame, min_cosine: float, scratch_dir: str
) -> DataFrame:
    """Find the cliques formed by nodes close to the centroid of a dense cluster.

    Returns ``node``, ``clique`` (the clique's smallest node id) and ``links`` (the node's link count within it).
    """
    if dense_probes.isEmpty():
        return nodes.selectExpr("node", "node AS clique", "rows AS links").limit(0)
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN

    def compute_centroid(members: pa.Table) -> pa.Table:
        rows, vectors, norms = next(
            _group_by_dimension(members.combine_chunks().to_batches()[0])
        )
        return pa.table(
            {
                "crowd": rows["crowd"][:1],
                "centre": [(vectors / norms[:, None]).sum(axis=0)],
            }
        )

    def filter_near_centroid(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, vectors, norms in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            centroids = rows["centre"].flatten().to_numpy().reshape(vectors.shape)
            is_near = (vectors * centroids).sum(
                axis=1
            ) > half_angle_cosine * norms * np.linalg.norm(centroids, axis=1)
            yield rows.select(["node", "crowd", "rows"]).filter(is_near)

    # A cluster spans many cells. Each node votes for its largest cell, then adopts the most common vote in that cell.
    largest_cells = dense_probes.groupBy("node").agg(
        F.max(struct("visitors", "cell"))["cell"].alias("choice")
    )
    votes = dense_probes.join(largest_cells, "node").groupBy("cell", "choice").count()
    clusters = stored(
        votes.groupBy("cell").agg(
            F.max(struct("count", "choice"))["choice"].alias("crowd")
        ),
        scratch_dir,
    )
    members = stored(
        largest_cells.withColumnRenamed("choice", "cell")
        .join(clusters, "cell")
        .join(nodes, "node"),
        scratch_dir,
    )
    row_number = F.row_number().over(Window.partitionBy("crowd").orderBy("digest"))
    sample = (
        members.withColumn("place", row_number)
        .filter(col("place") <= _CENTROID_SAMPLE_SIZE)
        .select("crowd", "vector")
    )
    centroids = stored(
        sample.groupBy("crowd").applyInArrow(
            compute_centroid, "crowd long, centre array<double>"
        ),
        scratch_dir,
    )
    candidates = members.join(centroids, "crowd").filter(
        size("vector") == size("centre")
    )
    clique_members = stored(
        candidates.mapInArrow(filter_near_centroid, "node long, crowd long, rows long"),
        scratch_dir,
    )
    cliques = stored(
        clique_members.groupBy("crowd").agg(
            F.min("node").alias("clique"), F.sum("rows").alias("size")
        ),
        scratch_dir,
    )
    return stored(
        clique_members.join(cliques, "crowd").selectExpr(
            "node", "clique", "size - rows AS links"
        ),
        scratch_dir,
    )


def _assign_tiles(
    collisions: DataFrame, tile_vectors: int, scratch_dir: str
) -> DataFrame:
    """Hash-partition each cell's nodes into blocks, and assign them to one tile per pair of blocks to compare.

    The cell's largest clique goes into the inner blocks, which need not be compared with each other.
    """
    clique_sizes = (
        collisions.filter("clique IS NOT NULL").groupBy("cell", "clique").count()
    )
    largest_cliques = stored(
        clique_sizes.groupBy("cell").agg(
            F.max(struct("count", "clique")).alias("core")
        ),
        scratch_dir,
    )
    core_size = zeroifnull("core.count")
    in_core = col("clique") == col("core.clique")
    n_inner = ceil(core_size / tile_vectors)
    n_outer = ceil((col("visitors") - core_size) / tile_vectors)
    block_hash = xxhash64("cell", "node")
    assignments = (
        collisions.join(largest_cliques, "cell", "left")
        .filter(n_outer > 0)
        .select(
            "cell",
            "node",
            coalesce("clique", "node").alias("clique"),
            when(in_core, n_outer + pmod(block_hash, n_inner))
            .otherwise(pmod(block_hash, n_outer))
            .alias("block"),
            explode(
                sequence(
                    lit(0), when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ).alias("partner"),
        )
    )
    return assignments.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )


def _verified(
    tiled_nodes: DataFrame, lattice: LatticeHash, min_cosine: float
) -> DataFrame:
    """Verify each tile's pairs, returning partial ``links`` counts for each node and a ``root`` it is connected to."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(
            batches,
            _TILE_KEY,
            lambda rows: np.ones(len(rows), np.int64),
            _VECTORS_PER_BATCH,
        ):
            for rows, vectors, norms in _group_by_dimension(batch):
                nodes, first_rows, row_to_node = np.unique(
                    rows["node"].to_numpy(), return_index=True, return_inverse=True
                )
                pairs = _find_similar_pairs(rows, vectors, norms, min_cosine)
                src = np.minimum(*row_to_node[pairs])
                dst = np.maximum(*row_to_node[pairs])
                first_cells = lattice.first_meetings(
                    vectors[first_rows] / norms[first_rows, None], src, dst
                )
                is_first_collision = first_cells == rows["cell"].to_numpy()[pairs[0]]
                src = src[is_first_collision]
                dst = dst[is_first_collision]
                weights = rows["rows"].to_numpy()[first_rows]
                link_counts = np.bincount(
                    np.append(src, dst), weights[np.append(dst, src)], len(nodes)
                )
                roots = nodes[component_labels(len(nodes), src, dst)]
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "root": roots,
                        "links": link_counts.astype(np.int64),
                    }
                ).filter(link_counts > 0)

    return (
        tiled_nodes.select(*_TILE_KEY, "block", "node", "clique", "vector", "rows")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block")
        .mapInArrow(verify_tiles, "node long, root long, links long")
    )


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows, vector matrix and norms for each distinct vector dimension.

    Vectors are scaled by a power of two, which preserves cosine similarity and avoids overflow or underflow in norms.
    """
    dimensions = pc.list_value_length(rows["vector"]).to_numpy()
    for dimension in np.unique(dimensions):
        group = rows.filter(dimensions == dimension)
        vectors = (
            group["vector"]
            .flatten()
            .cast(pa.float64())
            .to_numpy()
            .reshape(-1, dimension)
        )
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield group, vectors, np.linalg.norm(vectors, axis=1)


def _find_similar_pairs(
    rows: pa.RecordBatch, vectors: np.ndarray, norms: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return index pairs of rows from different cliques whose cosine similarity is at least ``min_cosine``.

    Rows are compared within the block of a single-block tile, or across the blocks of a two-block tile.
    """
    cell, low_block, high_block, block, clique = (
        rows[name].to_numpy() for name in (*_TILE_KEY, "block", "clique")
    )
    pairs = []
    for start, stop in pairwise(run_offsets(cell, low_block, high_block).tolist()):
        right_start = start + block[start:stop].searchsorted(high_block[start])
        is_single_block = low_block[start] == high_block[start]
        left = slice(start, stop if is_single_block else right_start)
        right = slice(right_start, stop)
        cosines = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        left_indices, right_indices = np.nonzero(cosines >= min_cosine)
        pairs.append([start + left_indices, right_start + right_indices])
    pairs = np.concatenate(pairs, axis=1)
    return pairs.compress(
        (pairs[0] < pairs[1]) & (clique[pairs[0]] != clique[pairs[1]]), axis=1
    )
