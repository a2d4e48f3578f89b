"""Format conversations as training windows within a token budget.

Spans of whole turns are selected using prefix sums of token counts. Each window after the first repeats the system turn
and recent history, both masked from the loss, so every assistant message is a target exactly once. Turns are shuffled
once. Very long conversations are first split into sections, which are formatted by separate tasks.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from operator import attrgetter, itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, desc, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm.arrays import iter_slices
from salesmart.llm.bpe import Encoder, Vocabulary
from salesmart.llm.chat_template import ChatTemplate
from salesmart.llm.frames import stored, text_bytes, limit_arrow_batch_size
from salesmart.llm.text import decoded
from salesmart.operators.running import add_preceding_aggregates

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "repeated_turns": pa.int32(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
        "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "over_budget": pa.bool_(),
        "n_windows": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_AUDIT_INPUT_COLUMNS = ("first_turn", "repeated_turns", "text", "loss_spans")
_AUDIT_OR_WINDOW_SCHEMA = pa.schema(
    [*_AUDIT_SCHEMA, *map(_WINDOW_SCHEMA.field, _AUDIT_INPUT_COLUMNS)]
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class _Turn:
    """A rendered turn: its opening delimiter, text and closing delimiter, and the token ids of each."""

    section: tuple[int | None, int]
    repeated: bool
    role: str
    parts: Sequence[str]
    ids: Sequence[np.ndarray]


def build_chat_windows(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int,
    history_turns: int = 2,
    template: ChatTemplate | None = None,
    loss_on_closing: bool = False,
    section_turns: int = 2048,
) -> DataFrame:
    """Format rows of an integer ``conv_id``, ``turn``, ``role`` and ``text`` as windows of at most ``max_tokens``.

    A window has ``conv_id``, ``first_turn`` (the number of turns covered by earlier windows), ``repeated_turns`` (the
    number of leading turns that are repeats), ``text`` with ``loss_spans`` in code points, and ``input_ids`` with
    ``loss_mask``. The loss covers new assistant messages and, with ``loss_on_closing``, their closing delimiters.

    A system turn is retained if it opens the conversation. Up to ``history_turns`` are repeated, using at most half of
    the remaining budget. Turns are never truncated: an oversized turn gets its own window, flagged ``over_budget``.

    Turns are sorted by ``turn``, nulls last, then by role and text. Duplicate rows are separate turns, a null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. A new window starts every
    ``section_turns`` turns. ``n_windows`` is the window count for conversations shorter than that, and null otherwise.
    """
    if max_tokens < 1 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "max_tokens must be positive, and history_turns from 0 to less than section_turns"
        )
    limit_arrow_batch_size(conversations.sparkSession)
    template = (template or ChatTemplate()).reserving(list(vocabulary.special_ids))

    def format_section(turns: list[_Turn]) -> list[dict[str, Any]]:
        windows = list(
            _build_section_windows(turns, max_tokens, history_turns, loss_on_closing)
        )
        _, first_turn = turns[0].section
        is_full_conversation = first_turn == 0 and len(turns) < section_turns
        return [
            window | {"n_windows": len(windows) if is_full_conversation else None}
            for window in windows
        ]

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(
            _render_turns(batches, template, Encoder(vocabulary)), attrgetter("section")
        )
        return _to_record_batches(
            (window for _, turns in sections for window in format_section(list(turns))),
            _WINDOW_SCHEMA,
        )

    turns = conversations.select(
        col("conv_id").cast("long").alias("conv_id"),
        col("turn").alias("turn"),
        coalesce(col("role").cast("string"), lit("")).cast("binary").alias("role"),
        text_bytes().alias("text"),
    )
    return (
        _split_into_sections(turns, section_turns, history_turns)
        .repartition("conv_id", "section_start")
        .sortWithinPartitions(
            "conv_id", "section_start", desc("repeated"), *_turn_order()
        )
        .mapInArrow(format_sections, from_arrow_schema(_WINDOW_SCHEMA))
    )


def audit_windows(
    windows: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Reconstruct each conversation from its windows, to verify that formatting dropped and duplicated nothing.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of each turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans.

    Windows may arrive in any order. A conversation whose ``n_windows`` are contiguous, as ``build_chat_windows`` emits
    them, is audited within its partition. Only the rest are shuffled. Hashing is sequential, so each of those streams
    through a single task, one batch at a time.
    """
    limit_arrow_batch_size(windows.sparkSession)
    template = template or ChatTemplate()

    def audit_or_pass_through(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, Any]]:
        for (conv_id, expected_count), group in groupby(
            _rows(batches), itemgetter("conv_id", "n_windows")
        ):
            if expected_count is not None:
                group = sorted(group, key=itemgetter("first_turn"))
                if len(group) == expected_count:
                    group = [_audit_conversation(conv_id, group, template)]
            yield from group

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        return _to_record_batches(
            (
                _audit_conversation(conv_id, rows, template)
                for conv_id, rows in conversations
            ),
            _AUDIT_SCHEMA,
        )

    map_side_results = stored(
        windows.select("conv_id", "n_windows", *_AUDIT_INPUT_COLUMNS).mapInArrow(
            lambda batches: _to_record_batches(
                audit_or_pass_through(batches), _AUDIT_OR_WINDOW_SCHEMA
            ),
            from_arrow_schema(_AUDIT_OR_WINDOW_SCHEMA),
        )
    )
    shuffled_audits = (
        map_side_results.where("first_turn IS NOT NULL")
        .select("conv_id", *_AUDIT_INPUT_COLUMNS)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
        .mapInArrow(audit_partition, from_arrow_schema(_AUDIT_SCHEMA))
    )
    return (
        map_side_results.where("first_turn IS NULL")
        .select(_AUDIT_SCHEMA.names)
        .unionByName(shuffled_audits)
    )


def window_spans(
    token_counts: Sequence[int], start: int, budget: int, history_turns: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, start, stop)`` spans covering the turns from ``start`` onwards.

    Each span repeats turns ``[history_start, start)`` as context and adds the new turns ``[start, stop)``.
    """
    prefix_sums = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_budget = min(budget // 2, budget - token_counts[start])
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start] - history_budget,
            max(0, start - history_turns),
            start,
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + budget) - 1,
        )
        yield history_start, start, stop
        start = stop


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _split_into_sections(
    turns: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Add ``section_start``. Later sections also get ``repeated`` copies of the system turn and of their history."""

    def assign_section(df: DataFrame, start: Column, repeated: bool) -> DataFrame:
        return df.select(
            *turns.columns,
            start.cast("long").alias("section_start"),
            lit(repeated).alias("repeated"),
        )

    keyed = turns.withColumn("key", struct("conv_id"))
    oversized_keys = stored(
        keyed.groupBy("key").count().where(col("count") > section_turns)
    )
    if oversized_keys.isEmpty():
        return assign_section(turns, lit(0), False)

    # This is a broadcast hash join if there are few oversized keys. Otherwise Spark can split the skewed partitions.
    numbered = add_preceding_aggregates(
        keyed.join(oversized_keys, "key", "left_semi"),
        _turn_order(),
        ["key"],
        {"place": lit(1)},
    )
    numbered = stored(numbered)
    turn_index = col("place")
    start = turn_index - turn_index % section_turns
    history = numbered.where(turn_index - start >= section_turns - history_turns)
    system_turns = numbered.where(
        (turn_index == 0) & (col("role") == lit(b"system"))
    ).drop("place")
    later_starts = numbered.where((turn_index > 0) & (turn_index == start)).select(
        "key", "place"
    )
    return (
        assign_section(keyed.join(oversized_keys, "key", "left_anti"), lit(0), False)
        .unionByName(assign_section(numbered, start, False))
        .unionByName(assign_section(history, start + section_turns, True))
        .unionByName(
            assign_section(later_starts.join(system_turns, "key"), turn_index, True)
        )
    )


def _render_turns(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, encoder: Encoder
) -> Iterator[_Turn]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_slices(batch["text"])
    ):
        roles = decoded(rows["role"])
        parts = list(map(template.render, roles, decoded(rows["text"])))
        ids, offsets = encoder([part for turn in parts for part in turn])
        part_ids = np.split(ids, offsets[1:-1])
        sections = zip(
            rows["conv_id"].to_pylist(), rows["section_start"].to_pylist(), strict=True
        )
        turn_ids = (part_ids[start : start + 3] for start in range(0, len(part_ids), 3))
        yield from map(
            _Turn, sections, rows["repeated"].to_pylist(), roles, parts, turn_ids
        )


def _build_section_windows(
    turns: list[_Turn], max_tokens: int, history_turns: int, loss_on_closing: bool
) -> Iterator[dict[str, Any]]:
    conv_id, first_turn = turns[0].section
    num_context_turns = sum(turn.repeated for turn in turns)
    if num_context_turns == len(turns):
        return
    has_system = (
        num_context_turns > history_turns if first_turn else turns[0].role == "system"
    )
    system_turns = turns[:has_system]
    dialogue_turns = turns[has_system:]
    token_counts = [sum(map(len, turn.ids)) for turn in turns]
    budget = max_tokens - sum(token_counts[:has_system])
    spans = list(
        window_spans(
            token_counts[has_system:],
            min(num_context_turns, history_turns),
            budget,
            history_turns,
        )
    )
    for history_start, start, stop in spans or [(0, 0, 0)]:
        window_turns = system_turns + dialogue_turns[history_start:stop]
        num_repeated = len(window_turns) - (stop - start) if first_turn else 0
        window = _build_window(window_turns, num_repeated, loss_on_closing)
        over_budget = len(window["input_ids"]) > max_tokens
        yield window | {
            "conv_id": conv_id,
            "first_turn": first_turn,
            "over_budget": over_budget,
        }
        first_turn += len(window_turns) - num_repeated


def _build_window(
    turns: Sequence[_Turn], num_repeated: int, loss_on_closing: bool
) -> dict[str, Any]:
    parts = [part for turn in turns for part in turn.parts]
    ids = [part for turn in turns for part in turn.ids]
    char_offsets, token_offsets = (
        list(accumulate(map(len, segments), initial=0)) for segments in (parts, ids)
    )
    loss_spans = []
    loss_mask = np.zeros(token_offsets[-1], bool)
    for index in range(num_repeated, len(turns)):
        if turns[index].role == "assistant":
            start = 3 * index + 1
            stop = 3 * index + 2 + loss_on_closing
            loss_spans.append((char_offsets[start], char_offsets[stop]))
            loss_mask[token_offsets[start] : token_offsets[stop]] = True
    return {
        "repeated_turns": num_repeated,
        "text": "".join(parts),
        "loss_spans": loss_spans,
        "input_ids": np.concatenate(ids),
        "loss_mask": loss_mask,
    }


def _audit_conversation(
    conv_id: int | None, windows: Iterable[dict[str, Any]], template: ChatTemplate
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        totals["n_windows"] += 1
        totals["formatted_chars"] += len(window["text"])
        for role, text in islice(
            template.turns(window["text"]), window["repeated_turns"], None
        ):
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = template.unescape(window["text"][span["start"] : span["stop"]])
            totals["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(
    rows: Iterator[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
