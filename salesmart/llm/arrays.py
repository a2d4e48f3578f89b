"""NumPy and Arrow helpers for the work inside a task.

Lists of lists are held as one flat array and ``offsets``: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one, with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def ngram_hashes(symbols: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of every ``length`` consecutive symbols, in a logarithmic number of passes."""
    hashes = symbols.astype(np.uint64)
    steps = list(_doubling_steps(length))
    for step, factor in zip(
        steps, splitmix64(np.arange(len(steps)) + 64 * seed) | np.uint64(3), strict=True
    ):
        hashes = hashes[:-step] * factor + hashes[step:]
    return splitmix64(hashes)


def sliding_minima(values: np.ndarray, length: int) -> np.ndarray:
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of a flat array, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start, ``size`` numbers from it on, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1] * step, sizes) + np.arange(
        0, offsets[-1] * step, step
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the stretches in which no key changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value lies among the sorted, non-empty ``keys``, and whether it is really there."""
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return places, keys[places] == wanted


def component_labels(count: int, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the smallest node that the links from ``ones`` to ``others`` connect it with."""
    labels = np.arange(count)
    while len(ones):
        np.minimum.at(labels, np.maximum(ones, others), np.minimum(ones, others))
        while not np.array_equal(further := labels[labels], labels):
            labels = further
        ones, others = labels[ones], labels[others]
        apart = ones != others
        ones, others = ones[apart], others[apart]
    return labels


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow array without nulls, and their offsets. The bytes are not copied."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of an Arrow list array, and their offsets. A null list is empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into stretches of whole texts that hold a few megabytes each."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    for start, stop in pairwise(run_offsets(starts // SLICE_BYTES)):
        yield slice(start, stop)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    weights: Callable[[pa.RecordBatch], np.ndarray],
    target: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup rows sorted by ``keys`` into batches of whole groups that weigh about ``target``, with group offsets.

    Many small groups then share the same array operations. The caller sees to it that no group is unbounded.
    """

    def group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*[rows[key].to_numpy() for key in keys])

    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        offsets, first = group_offsets(pending), 0
        totals = sizes_to_offsets(weights(pending))[offsets]
        while (last := np.searchsorted(totals, totals[first] + target)) < len(
            offsets
        ) - 1:
            yield pending[offsets[first] : offsets[last]], offsets[
                first : last + 1
            ] - offsets[first]
            first = last
        pending = pending[offsets[first] :]
    if pending:
        yield pending, group_offsets(pending)
