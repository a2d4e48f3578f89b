"""An exact Jaccard similarity self-join on word shingles, using token-group matrices.

1. Identical shingle sets are deduplicated. Sets with too many tokens that occur in no other set cannot reach the
   threshold and are pruned. This removes most of a corpus.
2. The remaining sets are sorted by their smallest tokens, to co-locate similar sets, and partitioned into small
   connected groups. Each group is stored as its token union plus one bit per token and member.
3. Prefix filtering: two groups can link only if they share one of their rarest tokens. Each such token has an owner,
   and all groups that contain the token are assigned to that owner.
4. Each owner's groups form a token-group matrix. It bounds each query's overlap with each group, and only groups
   that pass the bound are verified. Owners with too many groups are processed in tiles.

Document pairs are never materialized as rows. A large cluster of near-duplicates takes linear time, because groups
that are already connected are not compared. Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from salesmart.llm.arrays import (
    flatten_lists,
    list_array,
    splitmix64,
    sizes_to_offsets,
    iter_slices,
    rebatch_by_group,
)
from salesmart.llm.frames import (
    document_key,
    keep_canonical_rows,
    split_by_bloom_filter,
    stored,
    text_bytes,
    limit_arrow_batch_size,
)
from salesmart.llm.token_groups import (
    TokenMatrix,
    find_connected_groups,
    merge_linked_groups,
    flag_prefix_tokens,
    build_shingle_sets,
)
from salesmart.operators.components import find_component_roots
from salesmart.scratch import temporary_scratch_dir

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SETS_PER_GROUP = 64
# A minimum weight per group bounds the number of groups in a tile as well as the number of tokens.
_MIN_WEIGHT = 512


def similarity_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1 << 17,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, with no false negatives.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A null or blank text has no shingles and is never linked. For each input row, returns
    ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component, null only if every id
    in the component is null).
    """
    components = _find_components(documents, shingle_words, threshold, tile_tokens)
    return components.selectExpr(
        "key.doc_id", "size AS n_shingles", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_tokens: int = 1 << 17,
) -> DataFrame:
    """Return the row with the smallest id, unchanged, from each component found by ``similarity_components``."""
    with temporary_scratch_dir(documents.sparkSession, "components") as scratch_dir:
        components = _find_components(
            documents, shingle_words, threshold, tile_tokens, scratch_dir
        )
        return keep_canonical_rows(
            documents,
            components.groupBy("key", "keeper").agg(count("*").alias("copies")),
        )


def _find_components(
    documents: DataFrame,
    shingle_words: int,
    min_similarity: float,
    tile_tokens: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size``, and the smallest key in its component as ``keeper``."""
    if shingle_words < 1 or tile_tokens < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "shingle_words and tile_tokens must be positive, and the threshold above 0 and at most 1"
        )
    limit_arrow_batch_size(documents.sparkSession)
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    with temporary_scratch_dir(documents.sparkSession, "jaccard") as scratch_dir:
        profiles = stored(
            _build_set_profiles(texts, shingle_words, threshold), scratch_dir
        )
        profile_aggs = [
            first(name).alias(name)
            for name in ("size", "least", "greatest", "witnesses")
        ]
        sets = (
            profiles.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("key").alias("key"), *profile_aggs)
        )
        sets = stored(
            sets.withColumn("set", monotonically_increasing_id()), scratch_dir
        )

        candidate_sets = stored(_prune_isolated_sets(sets, threshold), scratch_dir)
        candidates = (
            split_by_bloom_filter(texts, candidate_sets, ["key"])[0]
            .dropDuplicates(["key"])
            .join(candidate_sets, "key")
        )
        groups = stored(
            _group_similar_sets(candidates, shingle_words, threshold, tile_tokens),
            scratch_dir,
        )
        roots = _find_group_roots(groups, threshold, tile_tokens, scratch_dir)

        members = groups.select("group", "members").join(
            roots.withColumnRenamed("node", "group"), "group", "left"
        )
        members = members.select(
            explode("members").alias("set"), coalesce("root", "group").alias("root")
        )
        labeled = sets.join(members, "set", "left").select(
            *_DIGEST_COLUMNS, "key", coalesce("root", "set").alias("root")
        )
        labeled = stored(labeled, scratch_dir)
        canonical_keys = stored(
            labeled.groupBy("root").agg(F.min("key").alias("keeper")), scratch_dir
        )
        components = profiles.join(
            labeled.drop("key").join(canonical_keys, "root"), _DIGEST_COLUMNS, "left"
        )
        return stored(
            components.select("key", "size", coalesce("keeper", "key").alias("keeper")),
            output_dir,
        )


def _build_set_profiles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each set's size, digest, min and max tokens, and ``witnesses`` (its tokens in a fixed hash range).

    The range's share of the hash space is 1.5 times the fraction of a set's tokens that a linked set can be missing.
    """
    max_witness_hash = (
        int(min(1, (1 - threshold) * Fraction(3, 2)) * (2**64 - 1)) - 2**63
    )

    def compute_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            tokens, offsets = build_shingle_sets(rows["text"], shingle_words)
            witness_indices = np.flatnonzero(tokens <= max_witness_hash)
            padded_tokens = np.append(tokens, 0)
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "size": np.diff(offsets),
                    "digest_high": np.diff(sizes_to_offsets(tokens)[offsets]),
                    "digest_low": np.diff(
                        sizes_to_offsets(splitmix64(tokens).view(np.int64))[offsets]
                    ),
                    "least": padded_tokens[offsets[:-1]],
                    "greatest": padded_tokens[offsets[1:] - 1],
                    "witnesses": list_array(
                        tokens[witness_indices],
                        np.searchsorted(witness_indices, offsets),
                    ),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    numeric_fields = (
        "size long, digest_high long, digest_low long, least long, greatest long"
    )
    return texts.mapInArrow(
        compute_profiles, f"key {key_type}, {numeric_fields}, witnesses array<long>"
    )


def _prune_isolated_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop sets that cannot reach the threshold because too many of their witness tokens occur in no other set."""
    sets_by_token = sets.select("set", explode("witnesses").alias("token")).groupBy(
        "token"
    )
    singleton_tokens = sets_by_token.agg(
        F.min("set").alias("set"), count("*").alias("holders")
    ).filter("holders = 1")
    sets_with_counts = sets.drop("witnesses").join(
        singleton_tokens.groupBy("set").count(), "set", "left"
    )
    scaled_max_missing = col("size") * (threshold.denominator - threshold.numerator)
    is_candidate = zeroifnull("count") * threshold.denominator <= scaled_max_missing
    return sets_with_counts.filter(is_candidate).select(
        "key", "set", "least", "greatest"
    )


def _group_similar_sets(
    candidates: DataFrame, shingle_words: int, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Group linked sets, using the smallest of ``members`` as group id. Range partitioning splits large clusters."""

    def iter_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[int, np.ndarray]]:
        block, n_tokens, min_token = {}, 0, None
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            tokens, offsets = build_shingle_sets(rows["text"], shingle_words)
            for set_id, set_tokens in zip(
                rows["set"].to_pylist(), np.split(tokens, offsets[1:-1]), strict=True
            ):
                if block and (
                    set_tokens[0] != min_token
                    or len(block) == _SETS_PER_GROUP
                    or n_tokens >= tile_tokens
                ):
                    yield block
                    block, n_tokens = {}, 0
                block[set_id], n_tokens, min_token = (
                    set_tokens,
                    n_tokens + len(set_tokens),
                    set_tokens[0],
                )
        if block:
            yield block

    def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_groups, n_tokens = [], 0
        for block in iter_blocks(batches):
            set_ids = np.array(list(block))
            for members, matrix in find_connected_groups(
                list(block.values()), threshold
            ):
                pending_groups.append((set_ids[members], matrix))
                n_tokens += len(matrix.union)
            if n_tokens >= tile_tokens:
                yield _groups_to_batch(pending_groups)
                pending_groups, n_tokens = [], 0
        if pending_groups:
            yield _groups_to_batch(pending_groups)

    sort_columns = ["least", "greatest", "set"]
    return (
        candidates.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("set", "text")
        .mapInArrow(
            build_groups,
            "group long, members array<long>, sizes array<long>, tokens array<long>, bits binary",
        )
    )


def _groups_to_batch(groups: list[tuple[np.ndarray, TokenMatrix]]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "group": [members.min() for members, _ in groups],
            "members": [members for members, _ in groups],
            "sizes": [matrix.sizes for _, matrix in groups],
            "tokens": [matrix.union for _, matrix in groups],
            "bits": [matrix.bits.tobytes() for _, matrix in groups],
        }
    )


def _decode_matrices(batch: pa.RecordBatch) -> list[TokenMatrix]:
    def to_arrays(column: str) -> list[np.ndarray]:
        values, offsets = flatten_lists(batch[column])
        return np.split(values.to_numpy(), offsets[1:-1])

    return [
        TokenMatrix(union, np.frombuffer(bits, np.uint8).reshape(len(union), -1), sizes)
        for union, bits, sizes in zip(
            to_arrays("tokens"),
            batch["bits"].to_pylist(),
            to_arrays("sizes"),
            strict=True,
        )
    ]


def _assign_groups_to_owners(
    groups: DataFrame, threshold: Fraction, scratch_dir: str
) -> DataFrame:
    """Return (``owner``, ``group``, ``weight``) assignments such that any two linked groups share an owner."""

    def select_prefix_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_tokens, offsets = flatten_lists(batch["shared"])
            tokens = shared_tokens.field("token").to_numpy()
            counts = shared_tokens.field("count").to_numpy()
            group_prefixes = []
            for matrix, (start, stop) in zip(
                _decode_matrices(batch), pairwise(offsets), strict=True
            ):
                frequencies = np.ones(len(matrix.union), np.int64)
                frequencies[np.searchsorted(matrix.union, tokens[start:stop])] = counts[
                    start:stop
                ]
                in_long_prefix, in_short_prefix = flag_prefix_tokens(
                    matrix, frequencies, threshold
                )
                selected = np.flatnonzero(in_long_prefix & (frequencies > 1))
                group_prefixes.append(
                    (
                        matrix.union[selected],
                        in_short_prefix[selected],
                        [len(selected)],
                        [len(matrix.union)],
                    )
                )
            selected, in_short_prefix, repeats, weights = map(
                np.concatenate, zip(*group_prefixes, strict=True)
            )
            group, weight = np.repeat(
                [batch["group"].to_numpy(), np.maximum(weights, _MIN_WEIGHT)],
                repeats,
                axis=1,
            )
            yield pa.record_batch(
                {
                    "token": selected,
                    "short": in_short_prefix,
                    "group": group,
                    "weight": weight,
                }
            )

    group_tokens = groups.select("group", explode("tokens").alias("token"))
    # Materialize aggregates before joining them back, so that Spark can split skewed tokens.
    frequencies = stored(
        group_tokens.groupBy("token").count().filter("count > 1"), scratch_dir
    )
    shared_tokens = group_tokens.join(frequencies, "token").groupBy("group")
    shared_tokens = shared_tokens.agg(
        collect_list(struct("token", "count")).alias("shared")
    )
    schema = "token long, short boolean, group long, weight long"
    prefixes = stored(
        groups.drop("members")
        .join(shared_tokens, "group")
        .mapInArrow(select_prefix_tokens, schema),
        scratch_dir,
    )
    has_candidate_pairs = (count("*") > 1) & bool_or("short")
    owners = prefixes.groupBy("token").agg(
        F.min("group").alias("owner"), has_candidate_pairs.alias("promising")
    )
    owners = stored(owners.filter("promising"), scratch_dir)
    return prefixes.join(owners, "token").select("owner", "group", "weight").distinct()


def _find_group_roots(
    groups: DataFrame, threshold: Fraction, tile_tokens: int, scratch_dir: str
) -> DataFrame:
    """Map each linked group, as ``node``, to the ``root`` of its connected component.

    The groups of a skewed owner are hash-partitioned into blocks. The first pass compares each block only with its
    neighbors in a binary tree, which is enough to connect a cluster. The second runs all remaining comparisons that
    could still add a link.
    """
    owner_groups = stored(
        _assign_groups_to_owners(groups, threshold, scratch_dir), scratch_dir
    )
    skewed_owners = (
        owner_groups.groupBy("owner")
        .agg(ceil(F.sum("weight") / tile_tokens).alias("blocks"))
        .filter("blocks > 1")
    )
    skewed_owners = stored(skewed_owners, scratch_dir)
    block = zeroifnull(pmod(xxhash64("owner", "group"), col("blocks")))
    tiles = array_distinct(array(block, shiftright(block, 1)))
    assignments = owner_groups.join(skewed_owners, "owner", "left").withColumn(
        "tile", explode(tiles)
    )
    edges = _find_component_edges(
        assignments.withColumn("component", col("group")),
        groups,
        threshold,
        tile_tokens,
    )
    roots = find_component_roots(edges, "node", "root", scratch_dir)
    if skewed_owners.isEmpty():
        return roots

    skewed_groups = owner_groups.join(skewed_owners, "owner", "left_semi").join(
        roots.withColumnRenamed("node", "group"), "group", "left"
    )
    skewed_groups = stored(
        skewed_groups.select(
            "owner", "group", "weight", coalesce("root", "group").alias("component")
        ),
        scratch_dir,
    )
    extra_edges = stored(
        _find_component_edges(
            _assign_remaining_tiles(skewed_groups, tile_tokens, scratch_dir),
            groups,
            threshold,
            tile_tokens,
        ),
        scratch_dir,
    )
    return (
        roots
        if extra_edges.isEmpty()
        else find_component_roots(
            roots.unionByName(extra_edges), "node", "root", scratch_dir
        )
    )


def _assign_remaining_tiles(
    skewed_groups: DataFrame, tile_tokens: int, scratch_dir: str
) -> DataFrame:
    """Assign tiles that compare groups outside an owner's largest component with each other and with that component."""
    component_weights = skewed_groups.groupBy("owner", "component").agg(
        F.sum("weight").alias("load")
    )
    layouts = component_weights.groupBy("owner").agg(
        F.max(struct("load", "component"))["component"].alias("core"),
        ceil(F.max("load") / tile_tokens).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / tile_tokens).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    block_hash = xxhash64("owner", "group")
    in_core = col("component") == col("core")
    block = when(in_core, n_outer + pmod(block_hash, n_inner)).otherwise(
        pmod(block_hash, n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assignments = skewed_groups.join(
        stored(layouts.filter(n_outer > 0), scratch_dir), "owner"
    ).withColumn("block", block)
    assignments = assignments.withColumn("partner", explode(partner_blocks)).filter(
        "partner != block"
    )
    return assignments.withColumn(
        "tile",
        least("block", "partner") * (n_outer + n_inner) + greatest("block", "partner"),
    )


def _find_component_edges(
    assignments: DataFrame, groups: DataFrame, threshold: Fraction, tile_tokens: int
) -> DataFrame:
    """Search each tile and return edges between components, at most one per tile assignment."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_batches = rebatch_by_group(
            batches,
            ["owner", "tile"],
            lambda batch: batch["weight"].to_numpy(),
            tile_tokens,
        )
        for batch, tile_offsets in tile_batches:
            matrices, components = (
                _decode_matrices(batch),
                batch["component"].to_numpy(),
            )
            roots = np.concatenate(
                [
                    merge_linked_groups(
                        matrices[start:stop], components[start:stop], threshold
                    )
                    for start, stop in pairwise(tile_offsets)
                ]
            )
            yield pa.record_batch({"node": components, "root": roots}).filter(
                components != roots
            )

    return (
        assignments.select("owner", "tile", "group", "weight", "component")
        .join(groups.drop("members"), "group")
        .repartition("owner", "tile")
        .sortWithinPartitions("owner", "tile")
        .mapInArrow(search_tiles, "node long, root long")
    )
