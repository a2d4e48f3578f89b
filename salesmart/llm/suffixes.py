"""Suffix array construction and derived arrays for the texts in a shard."""

import numpy as np


def append_terminators(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique terminator, smaller than any regular symbol, to each text so matches cannot span texts.

    Returns the concatenated texts and the terminator positions.
    """
    text_ids = np.arange(len(offsets) - 1)
    return (
        np.insert(symbols.astype(np.int32) + len(text_ids), offsets[1:], text_ids),
        offsets[1:] + text_ids,
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol of ``text`` must be unique.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied, by
    their own rank and the rank of the suffix ``depth`` positions ahead.
    """
    size = len(text)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int32)
    active_indices = starts = np.arange(size)
    keys, depth = text.astype(np.int64), 1
    while len(active_indices):
        keys, starts = _sort_by_key(keys, starts, size.bit_length())
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        ranks = np.maximum.accumulate(active_indices * is_group_start[:-1])
        rank[starts] = ranks
        tied = ~(is_group_start[:-1] & is_group_start[1:])
        # Filtering out fully sorted suffixes is only worth the cost when there are many of them.
        if 4 * np.count_nonzero(tied) < 3 * len(tied):
            suffix_array[active_indices] = starts
            tied = np.flatnonzero(tied)
            active_indices = active_indices.take(tied)
            starts = starts.take(tied)
            ranks = ranks.take(tied)
        keys = ranks << size.bit_length() | rank.take(starts + depth, mode="clip")
        depth *= 2
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key. Packs key and value into one integer when they fit, which is several times faster than argsort."""
    if int(keys.max()).bit_length() + value_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << value_bits | values
    packed.sort()
    return packed >> value_bits, packed & ((1 << value_bits) - 1)


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each element, or -1 if none. Uses pointer jumping."""
    padded = np.append(values, np.iinfo(np.int32).min).astype(np.int32)
    nearest = np.arange(-1, len(values) - 1)
    pending = np.flatnonzero(values[:-1] >= values[1:]) + 1
    while len(pending):
        candidates = nearest.take(nearest.take(pending))
        nearest[pending] = candidates
        pending = pending.compress(padded.take(candidates) >= padded.take(pending))
    return nearest


def next_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the next smaller value for each element, or ``len(values)`` if none."""
    return len(values) - 1 - previous_smaller_indices(values[::-1])[::-1]


def common_prefix_lengths(text: np.ndarray, other_starts: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix ``i`` and suffix ``other_starts[i]`` (-1 for none).

    When both starts of a match advance by one, the LCP decreases by one, so only the other pairs are compared.
    """
    has_match = (other_starts >= 0) & (text == text.take(other_starts))
    is_reducible = np.append(
        False, has_match[:-1] & (other_starts[1:] == other_starts[:-1] + 1)
    )
    positions = np.arange(len(text))
    stops = positions + has_match
    pending = np.flatnonzero(has_match & ~is_reducible)
    width = 1
    while len(pending):
        indices = stops.take(pending) + np.arange(width)[:, None]
        other_indices = indices + (other_starts.take(pending) - pending)
        is_equal = np.logical_and.accumulate(
            text.take(indices, mode="clip") == text.take(other_indices, mode="clip")
        )
        stops[pending] += is_equal.sum(axis=0)
        pending = pending.compress(is_equal[-1])
        width = min(2 * width, max(1, len(text) // (8 * len(pending) + 1)))
    return stops.take(np.maximum.accumulate(positions * ~is_reducible)) - positions


def longest_previous_factors(text: np.ndarray) -> np.ndarray:
    """Return the length of the longest substring at each position that also starts earlier (Crochemore and Ilie, 2008).

    The longest match starts at either the previous or the next smaller value in the suffix array.
    """
    suffix_array = build_suffix_array(text)
    padded_suffix_array = np.append(suffix_array, -1)
    other_starts = np.empty_like(suffix_array)
    max_lengths = np.zeros_like(suffix_array)
    for find_nearest_smaller in (previous_smaller_indices, next_smaller_indices):
        other_starts[suffix_array] = padded_suffix_array.take(
            find_nearest_smaller(suffix_array)
        )
        np.maximum(
            max_lengths, common_prefix_lengths(text, other_starts), out=max_lengths
        )
    return max_lengths
