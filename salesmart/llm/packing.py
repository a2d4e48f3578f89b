"""Cost-balanced packing of tokenized documents into training sequences.

Attention does not cross pieces, so a sequence costs the sum of ``length + quadratic_cost * length ** 2`` over its
pieces. Pieces are assigned longest first to the lowest-cost sequence with enough capacity. Planning uses only lengths
and runs in hash-partitioned pools of bounded size, so every pool has the corpus's length distribution and needs less
than one sequence of padding. Texts are tokenized once, and their ids are shuffled once to join with the plan.
"""

import heapq
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from salesmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    concat_ranges,
    iter_slices,
)
from salesmart.llm.bpe import Encoder, Vocabulary
from salesmart.llm.frames import (
    document_key,
    explode_copies,
    stored,
    text_bytes,
    limit_arrow_batch_size,
)
from salesmart.llm.text import decoded
from salesmart.scratch import temporary_scratch_dir

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PLACEMENT_FIELDS = ("piece", "skip", "length", "sequence", "offset")


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    quadratic_cost: float = 1 / 4096,
    pool_pieces: int = 8192,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack all tokens into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (in the document), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence, contiguous from 0). A document is split
    at multiples of the capacity, and its remainder is split further only if it fits in no sequence.

    A null or empty text yields only ``end_id``, and duplicate rows are packed once per occurrence. The result does not
    depend on partitioning. ``quadratic_cost`` is about 1 / (12 * hidden size) for a causal transformer.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    blocks = stored(_tokenize_into_blocks(documents, vocabulary, capacity, end_id))
    with temporary_scratch_dir(documents.sparkSession, "lengths") as scratch_dir:
        lengths = stored(
            blocks.groupBy("key", "first", "size").agg(count("*").alias("copies")),
            scratch_dir,
        )
        num_pools = math.ceil(
            (lengths.agg(F.sum("copies")).first()[0] or 1) / pool_pieces
        )
        plan = stored(
            _plan_placements(
                explode_copies(lengths), num_pools, capacity, quadratic_cost
            )
        )

    ids = expr(
        f"substring(ids, int(skip * {_TOKEN_ID_DTYPE.itemsize} + 1), int(length * {_TOKEN_ID_DTYPE.itemsize}))"
    )
    return plan.join(blocks.dropDuplicates(["key", "first"]), ["key", "first"]).select(
        "key.doc_id",
        (col("first") + col("skip")).alias("start"),
        "length",
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``input_ids`` padded to ``capacity`` and its pieces' ``doc_ids`` and ``lengths``."""
    limit_arrow_batch_size(pieces.sparkSession)

    @arrow_udf("array<int>")
    def unpack_ids(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        return list_array(
            data.view(_TOKEN_ID_DTYPE).astype(np.int32),
            offsets // _TOKEN_ID_DTYPE.itemsize,
        )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    concatenated = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id).astype(_TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        unpack_ids(padded).alias("input_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def balance_sequences(
    lengths: Sequence[int], capacity: int, quadratic_cost: float
) -> list[tuple[int, int, int, int, int]]:
    """Pack all pieces into the fewest sequences. Returns (piece, tokens skipped, length, sequence, offset) tuples."""
    piece_heap = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(piece_heap)
    # Sequences that fit the current piece are keyed by cost. The rest are keyed by fill, deferred for shorter pieces.
    available_heap: list[tuple[float, int, int]] = []
    deferred_heap = [
        (0, 0.0, sequence) for sequence in range(math.ceil(sum(lengths) / capacity))
    ]
    placements = []
    while piece_heap:
        negated_length, piece, skip = heapq.heappop(piece_heap)
        piece_length = -negated_length
        while deferred_heap and (
            not available_heap or deferred_heap[0][0] + piece_length <= capacity
        ):
            filled, cost, sequence = heapq.heappop(deferred_heap)
            heapq.heappush(available_heap, (cost, sequence, filled))
        cost, sequence, filled = heapq.heappop(available_heap)
        length = min(piece_length, capacity - filled)
        placements.append((piece, skip, length, sequence, filled))
        if length < piece_length:
            heapq.heappush(piece_heap, (length - piece_length, piece, skip + length))
        if filled + length < capacity:
            heapq.heappush(
                deferred_heap,
                (filled + length, cost + length + quadratic_cost * length**2, sequence),
            )
    return placements


def _tokenize_into_blocks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row into blocks of at most ``capacity`` ids, so no later step processes a whole long document."""
    limit_arrow_batch_size(documents.sparkSession)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for rows in (
            batch[part] for batch in batches for part in iter_slices(batch["text"])
        ):
            ids, offsets = encoder(decoded(rows["text"]))
            ids = np.insert(ids.astype(_TOKEN_ID_DTYPE), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            token_counts = np.diff(offsets)
            block_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(rows)), block_counts)
            block_starts = concat_ranges(offsets[:-1], block_counts, capacity)
            block_offsets = np.append(block_starts, len(ids))
            yield pa.record_batch(
                {
                    "key": rows["key"].take(row_indices),
                    "first": block_starts - offsets[row_indices],
                    "size": np.diff(block_offsets),
                    "doc_tokens": token_counts[row_indices],
                    "ids": binary_array(
                        ids.view(np.uint8), block_offsets * _TOKEN_ID_DTYPE.itemsize
                    ),
                }
            )

    texts = documents.select(document_key().alias("key"), text_bytes().alias("text"))
    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize, f"key {key_type}, first long, size long, doc_tokens long, ids binary"
    )


def _plan_placements(
    blocks: DataFrame, num_pools: int, capacity: int, quadratic_cost: float
) -> DataFrame:
    def plan_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("draw")
        placements = np.array(
            balance_sequences(pool["size"].to_pylist(), capacity, quadratic_cost),
            np.int64,
        )
        columns = dict(zip(_PLACEMENT_FIELDS, placements.T, strict=True))
        sources = pool.take(columns.pop("piece"))
        sequence_id = columns.pop("sequence") * num_pools + pool["pool"][0].as_py()
        return pa.table(
            {
                "key": sources["key"],
                "first": sources["first"],
                **columns,
                "sequence_id": sequence_id,
            }
        )

    hashed = blocks.select(
        "key", "first", "size", xxhash64("key", "first", "copy").alias("draw")
    )
    key_type = blocks.schema["key"].dataType.simpleString()
    return (
        hashed.withColumn("pool", pmod("draw", lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(
            plan_pool,
            f"key {key_type}, first long, skip long, length long, offset long, sequence_id long",
        )
    )
