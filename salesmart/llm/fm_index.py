"""A compressed FM-index (Ferragina and Manzini, 2000) over one shard's texts, with vectorized batch queries."""

import numpy as np

from salesmart.llm.arrays import sizes_to_offsets
from salesmart.llm.suffixes import (
    next_smaller_indices,
    previous_smaller_indices,
    common_prefix_lengths,
    build_suffix_array,
    append_terminators,
)

_LEAF = -1
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class RankBitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self._before.take(word_indices) + np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """A wavelet tree balanced by symbol frequency rather than alphabet range, so its size scales with text entropy.

    Symbol values must be contiguous from 0, with at least two distinct values.
    """

    def __init__(self, symbols: np.ndarray):
        symbol_offsets = sizes_to_offsets(np.bincount(symbols))
        lows = np.array([0])
        highs = np.array([len(symbol_offsets) - 1])
        levels, n_nodes = [], 1
        while len(lows):
            sizes = symbol_offsets[highs] - symbol_offsets[lows]
            splits = np.clip(
                np.searchsorted(symbol_offsets, symbol_offsets[lows] + sizes // 2),
                lows + 1,
                highs - 1,
            )
            bits = symbols >= np.repeat(splits.astype(symbols.dtype), sizes)
            lows = np.append(lows, splits)
            highs = np.append(splits, highs)
            is_internal = highs - lows > 1
            children = np.where(
                is_internal, n_nodes + np.cumsum(is_internal) - 1, _LEAF
            )
            levels.append(
                (
                    bits,
                    sizes,
                    splits,
                    children.reshape(2, -1).T,
                    symbol_offsets[lows].reshape(2, -1).T,
                )
            )
            symbols = np.append(symbols.compress(~bits), symbols.compress(bits))
            symbols = symbols[
                np.repeat(is_internal, symbol_offsets[highs] - symbol_offsets[lows])
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]
            n_nodes = n_nodes + np.count_nonzero(is_internal)

        bits, sizes, self._splits, children, sorted_starts = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._bits = RankBitVector(bits)
        self._children = children.ravel()
        self.size_in_bits = len(bits)
        # All nodes share one bit vector. Each edge stores the offset that maps a rank to a position in the child.
        node_starts = sizes_to_offsets(sizes)[:-1]
        ranks = self._bits.ones_before(node_starts)
        child_starts = np.where(children == _LEAF, sorted_starts, node_starts[children])
        self._shifts = (
            child_starts - np.column_stack([node_starts - ranks, ranks])
        ).ravel()

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus the count of equal symbols before each position.

        ``positions`` has one column per query symbol.
        """
        result, query_ids = np.empty_like(positions), np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            go_right = symbols >= self._splits.take(nodes)
            ranks = self._bits.ones_before(positions)
            edges = 2 * nodes + go_right
            positions, nodes = np.where(
                go_right, ranks, positions - ranks
            ) + self._shifts.take(edges), self._children.take(edges)
            is_leaf = nodes == _LEAF
            if is_leaf.any():
                result[:, query_ids.compress(is_leaf)] = positions.compress(
                    is_leaf, axis=1
                )
                active = np.flatnonzero(~is_leaf)
                query_ids, symbols, nodes, positions = (
                    array.take(active, -1)
                    for array in (query_ids, symbols, nodes, positions)
                )
        return result


class RangeMinima:
    """A range-minimum index that stores the minima of aligned blocks of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, starts: np.ndarray, stops: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        result = np.zeros(len(limits), bool)
        query_ids, active = np.arange(len(limits)), np.flatnonzero(starts < stops)
        for minima in self._levels:
            if not len(active):
                break
            query_ids, starts, stops, limits = (
                array.take(active) for array in (query_ids, starts, stops, limits)
            )
            result[query_ids] = is_below = (
                np.minimum(minima.take(starts), minima.take(stops - 1)) < limits
            )
            starts, stops = (starts + 1) >> 1, stops >> 1
            active = np.flatnonzero((starts < stops) & ~is_below)
        return result


class FMIndex:
    """An index of non-empty texts whose symbols are contiguous from 0. Each text has an ordinal; lower is earlier.

    Neither the texts nor their suffix array are retained. The index stores only the Burrows-Wheeler transform (BWT) as
    a wavelet tree, the nesting of suffix intervals, and the earliest text in each interval.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray):
        text, terminators = append_terminators(symbols, offsets)
        suffix_array = build_suffix_array(text)
        # The BWT encodes all terminators as 0 and shifts the other symbols up by one.
        self._transform = WaveletTree(
            np.maximum(text.take(suffix_array - 1) - (len(terminators) - 1), 0)
        )
        self._ages = RangeMinima(
            np.repeat(ordinals, np.diff(offsets) + 1).take(suffix_array)
        )
        predecessors = np.empty_like(suffix_array)
        predecessors[suffix_array] = np.append(-1, suffix_array[:-1])
        self._depths = np.concatenate(
            [
                [-1],
                common_prefix_lengths(text, predecessors).take(suffix_array[1:]),
                [-1],
            ],
            dtype=np.int32,
        )
        self._enclosing = np.array(
            [
                previous_smaller_indices(self._depths),
                next_smaller_indices(self._depths),
            ],
            np.int32,
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query position, among texts with a lower ordinal.

        Queries are processed from right to left (Ohlebusch et al., 2010). Each backward-search step
        prepends a symbol to the match. If that fails, the match is shortened to the enclosing suffix interval.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, positions, lengths = (
            offsets[:-1],
            offsets[1:] - 1,
            np.zeros(len(ordinals), np.int32),
        )
        intervals = np.repeat([[0], [len(self._depths) - 1]], len(ordinals), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts, positions, ordinals, lengths, intervals = (
                array.take(active, -1)
                for array in (starts, positions, ordinals, lengths, intervals)
            )
            next_intervals = self._transform.sorted_places(
                symbols.take(positions) + 1, intervals
            )
            can_extend = self._ages.any_below(*next_intervals, ordinals)
            should_advance = can_extend | (lengths == 0)

            to_shorten = np.flatnonzero(~should_advance)
            bounds = intervals.take(to_shorten, 1)
            depths = self._depths.take(bounds)
            deeper_bounds = np.where(depths[0] >= depths[1], *bounds)
            intervals, lengths = (
                np.where(can_extend, next_intervals, intervals),
                lengths + can_extend,
            )
            intervals[:, to_shorten], lengths[to_shorten] = self._enclosing.take(
                deeper_bounds, 1
            ), self._depths.take(deeper_bounds)
            statistics[positions] = lengths
            positions = positions - should_advance
        return statistics
