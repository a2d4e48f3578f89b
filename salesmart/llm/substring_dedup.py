"""Cross-document passage deduplication using a word-level FM-index per shard.

``repeats`` co-locates candidate duplicates in one shard, where they are indexed and then queried against the index.
A duplicate starts at every position whose matching statistic against earlier documents reaches the threshold.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from salesmart.llm.arrays import iter_slices, struct_array
from salesmart.llm.fm_index import FMIndex
from salesmart.llm.frames import unnest_rows
from salesmart.llm.repeats import (
    SPANS_TYPE,
    RepeatFinder,
    merge_spans,
    remaining_parts,
    with_repeats,
)
from salesmart.llm.text import Words


class _PassageFinder(RepeatFinder):
    within_documents = False

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        return words.hashes(), words.offsets

    def byte_ranges(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return Words(texts).byte_ranges(rows, starts, stops)

    def earlier_matches(
        self, texts: pa.Array, doc_ids: np.ndarray, group_offsets: np.ndarray
    ) -> np.ndarray:
        words = Words(texts)
        doc_ranks = np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
        shard = words.numbers(), words.offsets, doc_ranks
        return FMIndex(*shard).matching_statistics(*shard)


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 50, shard_words: int = 1 << 20
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are delimited by ASCII whitespace and compared byte for byte, always against the original input.
    ``text`` is replaced by the remaining text, with whitespace preserved. Adds ``n_words``, ``n_removed`` and
    ``removed_spans`` (the merged removed ranges, as word offsets).

    Duplicates within a document, or between rows with the same id, are kept. Null text stays null and has zero words.
    """

    @arrow_udf(f"kept binary, n_words long, n_removed long, removed_spans {SPANS_TYPE}")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeats in (
            (data[chunk], spans[chunk])
            for data, spans in batches
            for chunk in iter_slices(data)
        ):
            words = Words(texts)
            rows, starts, stops, spans = merge_spans(repeats)
            parts = remaining_parts(
                texts, rows, *words.byte_ranges(rows, starts, stops)
            )
            yield struct_array(
                kept=pa.array(map(b"".join, parts), pa.binary()),
                n_words=np.diff(words.offsets),
                n_removed=np.bincount(rows, stops - starts, len(texts)).astype(
                    np.int64
                ),
                removed_spans=spans,
            )

    annotated = with_repeats(documents, _PassageFinder(min_words, shard_words))
    result = col("result")
    return unnest_rows(
        annotated.select(
            "row", remove_spans.asNondeterministic()("data", "repeats").alias("result")
        ),
        text=when(col("row.text").isNotNull(), result["kept"].cast("string")),
        **{name: result[name] for name in ("n_words", "n_removed", "removed_spans")},
    )
