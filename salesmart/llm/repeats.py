"""Content-based sharding that co-locates all copies of a passage in one small index.

A corpus-wide index does not fit in memory, and searching every shard for every document would take quadratic time, so
the corpus is partitioned by content. A window is a fixed number of consecutive symbols (words or bytes).

1. Compute each window's anchor (minimizer): the minimum hash of its n-grams. Identical windows share an anchor, and
   adjacent windows usually do, which yields about one row per third of a window length.
2. Drop anchors that occur only once, which filters out most of the corpus. Assign each remaining anchor an owner: one
   of the text regions containing it. Many anchors of a duplicate passage share an owner, so it is shuffled as one span.
3. Group spans by owner and batch whole groups into shards. The caller's index finds the windows that occur earlier in
   the shard. It compares the actual symbols; hashes are only used for partitioning.
4. Salt any group too large for one shard across several. Duplicates found in any of those shards are final. The other
   spans repeat these steps, with whole-window hashes as anchors, until no group is oversized.
"""

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from salesmart.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    ngram_hashes,
    list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    iter_slices,
    sliding_minima,
    struct_array,
    rebatch_by_group,
)
from salesmart.llm.frames import (
    nest_rows,
    split_by_bloom_filter,
    stored,
    text_bytes,
    limit_arrow_batch_size,
)
from salesmart.scratch import temporary_scratch_dir

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_LAST_ID = 2**63 - 1
_REGION_WINDOWS = 8
# Hash in blocks so the working set fits in the CPU cache regardless of text length.
_HASH_BLOCK = 1 << 15
# ``scope`` is the owner of the oversized group a span must still be compared against. Whole documents have scope 0.
_SPAN_SCHEMA = "scope long, doc long, digest long, first long, size long, data binary"
_FIRST_SEEN, _REPEAT = 1, 2


@dataclass(frozen=True)
class RepeatFinder(ABC):
    """Base class defining tokenization and per-shard duplicate search. Shards hold about ``shard_symbols`` symbols."""

    window: int
    shard_symbols: int
    within_documents: ClassVar[bool]

    def __post_init__(self) -> None:
        if self.window < 1 or self.shard_symbols < 4 * self.region:
            raise ValueError(
                f"the window must be positive, and a shard must hold {4 * _REGION_WINDOWS} of them"
            )

    @property
    def region(self) -> int:
        return _REGION_WINDOWS * self.window

    @abstractmethod
    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-encoded symbols, consistent across batches, and the offset of each text."""

    @abstractmethod
    def byte_ranges(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges in the given rows to byte ranges in the concatenated ``texts``."""

    @abstractmethod
    def earlier_matches(
        self, texts: pa.Array, doc_ids: np.ndarray, group_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest earlier match at each symbol. Each group is passed in corpus order."""

    def cut(
        self, texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.Array:
        data = flatten_bytes(texts)[0].data
        starts, stops = self.byte_ranges(texts, rows, starts, stops)
        return pa.array(
            [
                bytes(data[start:stop])
                for start, stop in zip(starts, stops, strict=True)
            ],
            pa.binary(),
        )


def with_repeats(documents: DataFrame, finder: RepeatFinder) -> DataFrame:
    """Nest each row in a struct and add ``data`` (text bytes) and ``repeats`` (symbol ranges of duplicate windows).

    Ranges are unordered and may overlap; see ``merge_spans``. ``repeats`` is null for rows without duplicates.
    """
    limit_arrow_batch_size(documents.sparkSession)
    join_keys = {
        "doc": coalesce(col("doc_id").cast("long"), lit(_LAST_ID)),
        "digest": xxhash64(text_bytes()),
    }
    piece_cols = {
        "scope": lit(0).cast("long"),
        **join_keys,
        "first": lit(0).cast("long"),
        "data": text_bytes(),
    }
    pieces = documents.select(
        *[column.alias(name) for name, column in piece_cols.items()]
    )
    repeat_dfs = []
    with temporary_scratch_dir(documents.sparkSession, "repeats") as scratch_dir:
        for attempt in itertools.count():
            result = _search(pieces, finder, attempt, scratch_dir)
            repeat_dfs.append(result.filter("data IS NULL"))
            pieces = result.filter("data IS NOT NULL").drop("size")
            if pieces.isEmpty():
                break
        span = expr("named_struct('start', int(first), 'stop', int(first + size))")
        repeat_spans = reduce(DataFrame.unionByName, repeat_dfs)
        repeats = stored(
            repeat_spans.groupBy(*join_keys).agg(collect_list(span).alias("repeats"))
        )
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    candidates, unmatched = split_by_bloom_filter(
        nest_rows(documents, **join_keys), repeats, list(join_keys)
    )
    joined = candidates.join(repeats, list(join_keys), "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.withColumn("data", data)


def merge_spans(
    repeats: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Merge each row's overlapping or adjacent spans. Return row indices, starts, stops and per-row span lists."""
    spans, offsets = flatten_lists(repeats)
    row_prefixes = parent_indices(offsets) << 32
    starts, stops = (
        np.sort(row_prefixes + spans.field(name).to_numpy())
        for name in ("start", "stop")
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_gap[:-1]]
    stops = stops[is_gap[1:]]
    rows = starts >> 32
    starts = starts.astype(np.int32)
    stops = stops.astype(np.int32)
    span_lists = list_array(
        struct_array(start=starts, stop=stops),
        np.searchsorted(rows, np.arange(len(offsets))),
    )
    return rows, starts, stops, span_lists


def remaining_parts(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[list[bytes]]:
    """Return the segments of each text outside the sorted, disjoint byte ranges produced by ``byte_ranges``."""
    data, offsets = flatten_bytes(texts)
    data, cursors = data.tobytes(), offsets[:-1].tolist()
    parts: list[list[bytes]] = [[] for _ in cursors]
    for row, start, stop in zip(
        rows.tolist(), starts.tolist(), stops.tolist(), strict=True
    ):
        parts[row].append(data[cursors[row] : start])
        cursors[row] = stop
    return [
        [*head, data[start:stop]]
        for head, start, stop in zip(parts, cursors, offsets[1:].tolist(), strict=True)
    ]


def _search(
    pieces: DataFrame, finder: RepeatFinder, attempt: int, scratch_dir: str
) -> DataFrame:
    """Run one search pass. Spans with null ``data`` are confirmed duplicates; the others need another pass."""
    pieces = pieces.withColumn("piece", xxhash64("scope", "digest", "first"))
    candidates = stored(
        _find_candidate_ranges(pieces, finder, attempt, scratch_dir), scratch_dir
    )
    size = F.sum(col("stop") - col("start"))
    skewed = (
        candidates.groupBy("owner")
        .agg(ceil(size / finder.shard_symbols).alias("shards"))
        .filter("shards > 1")
    )
    salt = pmod(xxhash64("doc", "piece", "start"), col("shards"))
    scope = when(salt.isNotNull(), col("owner"))
    assignment = struct(
        "start", "stop", xxhash64("owner", salt).alias("group"), scope.alias("scope")
    )
    assignments = candidates.join(stored(skewed, scratch_dir), "owner", "left")
    assignments = assignments.groupBy("doc", "piece").agg(
        collect_list(assignment).alias("orders")
    )
    # Rows are deduplicated map-side in each task, and the join reuses this shuffle.
    deduped = split_by_bloom_filter(pieces.drop("scope"), candidates, ["piece"])[
        0
    ].dropDuplicates(["doc", "piece"])
    return stored(
        deduped.join(assignments, ["doc", "piece"])
        .mapInArrow(
            lambda batches: _extract_spans(batches, finder),
            f"{_SPAN_SCHEMA}, group long",
        )
        .repartition("group")
        .sortWithinPartitions("group", "doc", "digest", "first")
        .mapInArrow(lambda batches: _search_shards(batches, finder), _SPAN_SCHEMA),
        scratch_dir,
    )


def _find_candidate_ranges(
    pieces: DataFrame, finder: RepeatFinder, attempt: int, scratch_dir: str
) -> DataFrame:
    """Return the symbol range to send to each ``owner``, for every region of every piece."""
    runs = pieces.select("scope", "doc", "piece", "data").mapInArrow(
        lambda batches: _anchor_runs(batches, finder, attempt),
        "anchor long, doc long, piece long, start int, stop int, sightings int",
    )
    region = expr(f"start DIV {finder.region}")
    is_repeated = (
        F.sum("sightings") > 1
        if finder.within_documents
        else F.min("doc") < F.max("doc")
    )
    owner = F.min(xxhash64("piece", region))
    anchors = runs.groupBy("anchor").agg(
        owner.alias("owner"), is_repeated.alias("repeated")
    )
    # Materialise so the join has a dedicated shuffle on each side, which lets Spark split a skewed anchor.
    repeated_anchors = stored(anchors.filter("repeated").drop("repeated"), scratch_dir)
    return (
        runs.join(repeated_anchors, "anchor")
        .groupBy("doc", "piece", "owner", region.alias("region"))
        .agg(
            F.min("start").alias("start"),
            (F.max("stop") + finder.window - 1).alias("stop"),
        )
        .drop("region")
    )


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], finder: RepeatFinder, attempt: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows sharing an anchor. ``sightings`` is 2 if it recurs within the run, else 1."""
    gram = finder.window if attempt else max(1, finder.window // 3)
    for pieces in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["data"])
    ):
        symbols, offsets = finder.symbols(pieces["data"])
        if len(symbols) < finder.window:
            continue
        changes, anchors, recurrences = _anchor_changes(
            symbols, finder.window, gram, attempt
        )
        window_stops = np.maximum(offsets[:-1], offsets[1:] - finder.window + 1)
        boundaries = np.sort(np.concatenate([changes, offsets, window_stops]))
        rows = np.searchsorted(offsets[:-1], boundaries[:-1], "right") - 1
        # Drop runs in which no window starts, and split runs longer than a region.
        split_counts = -(-np.diff(boundaries) // finder.region) * (
            boundaries[:-1] < window_stops[rows]
        )
        starts = concat_ranges(boundaries[:-1], split_counts, finder.region)
        rows = np.repeat(rows, split_counts)
        stops = np.minimum(
            starts + finder.region, np.repeat(boundaries[1:], split_counts)
        )
        has_recurrence = np.searchsorted(recurrences, stops) > np.searchsorted(
            recurrences, starts, "right"
        )
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64)
        yield pa.record_batch(
            {
                "anchor": anchors ^ pieces["scope"].to_numpy()[rows],
                "doc": pieces["doc"].take(rows),
                "piece": pieces["piece"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "stop": (stops - offsets[rows]).astype(np.int32),
                "sightings": has_recurrence.astype(np.int32) + 1,
            }
        )


def _anchor_changes(
    symbols: np.ndarray, window: int, gram: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return the window indices where the anchor changes, their anchors, and the indices where the anchor recurs."""
    results = [
        (
            [0],
            ngram_hashes(symbols[:window], gram, seed).min(keepdims=True),
            np.empty(0, np.int64),
        )
    ]
    for start in range(0, len(symbols) - window, _HASH_BLOCK):
        hashes = ngram_hashes(symbols[start : start + _HASH_BLOCK + window], gram, seed)
        minima = sliding_minima(hashes, window - gram + 1)
        changed = minima[1:] != minima[:-1]
        changes = np.flatnonzero(changed) + 1
        recurrences = (
            np.flatnonzero(~changed & (hashes[window - gram + 1 :] == minima[1:])) + 1
        )
        results.append((start + changes, minima[changes], start + recurrences))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _extract_spans(
    batches: Iterator[pa.RecordBatch], finder: RepeatFinder
) -> Iterator[pa.RecordBatch]:
    for pieces in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["data"])
    ):
        ranges, offsets = flatten_lists(pieces["orders"])
        rows = parent_indices(offsets)
        starts = ranges.field("start").to_numpy()
        stops = ranges.field("stop").to_numpy()
        data = finder.cut(pieces["data"], rows, starts, stops)
        spans = _build_span_batch(
            pieces, ranges.field("scope"), rows, starts, stops, data
        )
        yield spans.append_column("group", ranges.field("group"))


def _search_shards(
    batches: Iterator[pa.RecordBatch], finder: RepeatFinder
) -> Iterator[pa.RecordBatch]:
    shards = rebatch_by_group(
        batches,
        ["group"],
        lambda spans: spans["size"].to_numpy(),
        finder.shard_symbols // 2,
    )
    for shard, group_offsets in shards:
        sizes = shard["size"].to_numpy()
        match_lengths = finder.earlier_matches(
            shard["data"], shard["doc"].to_numpy(), group_offsets
        )
        span_indices = np.repeat(np.arange(len(shard), dtype=np.int32), sizes)
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        is_window = positions <= np.repeat(sizes - finder.window, sizes)
        states = is_window.astype(np.int8) + (match_lengths >= finder.window)
        runs = run_offsets(states, span_indices)
        states = states[runs[:-1]]
        rows = span_indices[runs[:-1]]
        starts = positions[runs[:-1]]
        ranges = np.array([rows, starts, starts + np.diff(runs) + finder.window - 1])

        repeats = ranges[:, states == _REPEAT]
        yield _build_span_batch(
            shard,
            shard["scope"].take(repeats[0]),
            *repeats,
            pa.nulls(repeats.shape[1], pa.binary()),
        )
        pending = ranges[
            :,
            (states == _FIRST_SEEN)
            & shard["scope"].is_valid().to_numpy(zero_copy_only=False)[rows],
        ]
        if pending.size:
            yield _build_span_batch(
                shard,
                shard["scope"].take(pending[0]),
                *pending,
                finder.cut(shard["data"], *pending),
            )


def _build_span_batch(
    sources: pa.RecordBatch,
    scopes: pa.Array,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    data: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "scope": scopes,
            "doc": sources["doc"].take(rows),
            "digest": sources["digest"].take(rows),
            "first": sources["first"].to_numpy()[rows] + starts,
            "size": (stops - starts).astype(np.int64),
            "data": data,
        }
    )
