"""Byte-level substring deduplication using a longest previous factor (LPF) array per shard.

``repeats`` co-locates candidate duplicates in one shard, in corpus order. A suffix array then gives the longest
substring at each position that also starts earlier. The first occurrence has no earlier match, so it is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, when

from salesmart.llm.arrays import (
    flatten_bytes,
    parent_indices,
    run_offsets,
    iter_slices,
    struct_array,
)
from salesmart.llm.frames import unnest_rows
from salesmart.llm.repeats import (
    SPANS_TYPE,
    RepeatFinder,
    merge_spans,
    remaining_parts,
    with_repeats,
)
from salesmart.llm.suffixes import longest_previous_factors, append_terminators

# Groups are independent, so sort them in small batches to keep the arrays in the CPU cache.
_SORT_BATCH_BYTES = 1 << 15


class _StringFinder(RepeatFinder):
    within_documents = True

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_bytes(texts)

    def byte_ranges(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        row_offsets = flatten_bytes(texts)[1][rows]
        return row_offsets + starts, row_offsets + stops

    def earlier_matches(
        self, texts: pa.Array, doc_ids: np.ndarray, group_offsets: np.ndarray
    ) -> np.ndarray:
        batch_offsets = run_offsets(
            flatten_bytes(texts)[1][group_offsets[:-1]] // _SORT_BATCH_BYTES
        )
        match_lengths = []
        for start, stop in zip(batch_offsets[:-1], batch_offsets[1:], strict=True):
            data, offsets = flatten_bytes(
                texts[group_offsets[start] : group_offsets[stop]]
            )
            # Give each group a disjoint alphabet, because two groups may contain the same position of a document.
            alphabet_offsets = (
                parent_indices(
                    offsets[group_offsets[start : stop + 1] - group_offsets[start]]
                )
                << 8
            )
            text, terminators = append_terminators(alphabet_offsets | data, offsets)
            match_lengths.append(np.delete(longest_previous_factors(text), terminators))
        return np.concatenate(match_lengths)


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``min_bytes`` consecutive UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the same document
    (overlaps included). Matches are computed on the original input and never cross document boundaries. Adds
    ``n_bytes``, ``n_removed``, ``removed_spans`` (the merged removed ranges) and ``kept_bytes``. ``text`` is replaced
    by the kept bytes, excluding any partial characters left at span boundaries.

    Duplicate rows are not matched against each other. Null text stays null and has zero bytes.
    """
    finder = _StringFinder(min_bytes, shard_bytes)

    @arrow_udf(
        f"text string, kept_bytes binary, n_removed long, removed_spans {SPANS_TYPE}"
    )
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeats in (
            (data[chunk], spans[chunk])
            for data, spans in batches
            for chunk in iter_slices(data)
        ):
            rows, starts, stops, spans = merge_spans(repeats)
            row_parts = remaining_parts(
                texts, rows, *finder.byte_ranges(texts, rows, starts, stops)
            )
            yield struct_array(
                text=pa.array(
                    [
                        "".join(p.decode(errors="ignore") for p in parts)
                        for parts in row_parts
                    ],
                    pa.string(),
                ),
                kept_bytes=pa.array(map(b"".join, row_parts), pa.binary()),
                n_removed=np.bincount(rows, stops - starts, len(texts)).astype(
                    np.int64
                ),
                removed_spans=spans,
            )

    # Avoid sending texts without duplicates to the Python worker.
    has_repeats = col("repeats").isNotNull()
    result = col("result")
    deduped = remove_spans.asNondeterministic()(
        when(has_repeats, col("data")).otherwise(lit(b"")), "repeats"
    )
    return unnest_rows(
        with_repeats(documents, finder).withColumn("result", deduped),
        text=when(has_repeats, result["text"]).otherwise(col("row.text")),
        n_bytes=octet_length("data").cast("long"),
        n_removed=result["n_removed"],
        removed_spans=result["removed_spans"],
        kept_bytes=when(has_repeats, result["kept_bytes"]).otherwise(col("data")),
    )
