"""Byte-pair encoding of words by dynamic programming over their prefixes.

Removing the last token of an encoding gives the encoding of the remaining prefix (Berglund and van der Merwe, 2023).
Each prefix therefore has exactly one last token: of the tokens that end there, the one that no merge would join with
the preceding token. An Aho-Corasick automaton lists the candidates, longest first. Backtracking through the last tokens
from the end of the word gives the same ids as applying the merges in order, in time linear in the word length.
"""

import functools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_NONE = -1
# With fewer words than this remaining, vectorized operations are slower than a plain loop.
_MIN_VECTORIZED_BATCH = 48


def byte_characters() -> list[str]:
    """Return the byte-to-character mapping: visible Latin-1 characters map to themselves, the rest to U+0100 and up."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    ]


class SuffixAutomaton:
    """An Aho-Corasick automaton that matches the tokens ending at each position of a word.

    ``longest[state]`` is the longest match, and ``shorter[token]`` is the next shorter match.
    """

    def __init__(self, token_symbols: Mapping[int, tuple[int, ...]], tokens: int):
        self._stride = tokens
        prefixes = {
            symbols[:end]
            for symbols in token_symbols.values()
            for end in range(len(symbols) + 1)
        }
        states = {
            prefix: state for state, prefix in enumerate(sorted(prefixes, key=len))
        }
        token_by_symbols = {symbols: token for token, symbols in token_symbols.items()}
        edges = [_NONE]
        failure_links = [0]
        longest = [_NONE]
        self.shorter = np.full(tokens, _NONE)
        for prefix in list(states)[1:]:
            edges.append(states[prefix[:-1]] * tokens + prefix[-1])
            failure_links.append(
                next(
                    states[prefix[i:]]
                    for i in range(1, len(prefix) + 1)
                    if prefix[i:] in states
                )
            )
            longest.append(token_by_symbols.get(prefix, longest[failure_links[-1]]))
            if prefix in token_by_symbols:
                self.shorter[token_by_symbols[prefix]] = longest[failure_links[-1]]
        self._edges = pd.Index(edges)
        self._fallback = np.array(failure_links)
        self.longest = np.array(longest)

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states * self._stride + symbols)
        unmatched = np.flatnonzero(next_states == _NONE)
        if len(unmatched):
            next_states[unmatched] = self.advance(
                self._fallback[states[unmatched]], symbols[unmatched]
            )
        return next_states

    def advance_one(self, state: int, symbol: int) -> int:
        while (edge := state * self._stride + symbol) not in self._edges:
            state = self._fallback.item(state)
        return self._edges.get_loc(edge)


class MergeModel:
    """A byte-level vocabulary with its ordered merges. ``word_end_suffix`` is appended to the last byte of a word."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end_suffix: str = "",
    ):
        self._tokens = max(vocabulary.values()) + 1
        self._inner_bytes = np.array(
            [vocabulary[character] for character in byte_characters()]
        )
        self._final_bytes = np.array(
            [vocabulary[character + word_end_suffix] for character in byte_characters()]
        )
        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        lefts, rights, merged = np.array(merge_rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(lefts * self._tokens + rights)
        self._rank, self._left, self._right = np.full((3, self._tokens), _NONE)
        ranks = np.arange(len(merged))
        self._rank[merged], self._left[merged], self._right[merged] = (
            ranks,
            lefts,
            rights,
        )
        if np.any(self._rank[merged] != ranks) or np.any(
            np.maximum(self._rank[lefts], self._rank[rights]) >= ranks
        ):
            raise ValueError(
                "each token must come from one merge, after the merges that make its parts"
            )

        # A token whose own bytes encode differently is unreachable, and must be excluded from the automaton.
        token_symbols = {
            token: (token,)
            for token in np.union1d(self._inner_bytes, self._final_bytes).tolist()
        }
        for (left, right, token), is_valid in zip(
            merge_rules, self._compatible(lefts, rights, ranks), strict=True
        ):
            if is_valid and left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        self._length = np.array(
            [len(token_symbols.get(token, ())) for token in range(self._tokens)]
        )
        self._automaton = SuffixAutomaton(token_symbols, self._tokens)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the bytes of non-empty words, returning the token ids and per-word offsets."""
        symbols = self._inner_bytes[data]
        starts, positions = offsets[:-1], offsets[1:] - 1
        symbols[positions] = self._final_bytes[data[positions]]
        last_tokens = self._last_tokens(symbols, offsets)
        is_token_end = np.zeros(len(last_tokens), bool)
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._length[last_tokens[positions]]
            in_word = positions >= starts
            positions = positions[in_word]
            starts = starts[in_word]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends].astype(np.int32), np.searchsorted(
            token_ends, offsets
        )

    def _last_tokens(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of every prefix, vectorizing across words until only the longest few remain."""
        last_tokens = np.empty(len(symbols), np.int64)
        automaton = self._automaton
        positions, stops = offsets[:-1], offsets[1:]
        states = np.zeros(len(positions), np.int64)
        depth = 0
        while len(positions) >= _MIN_VECTORIZED_BATCH:
            depth += 1
            states = automaton.advance(states, symbols[positions])
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                ambiguous = np.flatnonzero(
                    (self._length[tokens] < depth)
                    & (automaton.shorter[tokens] != _NONE)
                )
                pending = pending[ambiguous]
                tokens = tokens[ambiguous]
                no_limit = np.full(len(pending), len(self._pairs))
                invalid = np.flatnonzero(
                    ~self._compatible(
                        last_tokens[pending - self._length[tokens]], tokens, no_limit
                    )
                )
                pending = pending[invalid]
                tokens = automaton.shorter[tokens[invalid]]
            active = np.flatnonzero(positions + 1 < stops)
            positions = positions[active] + 1
            stops = stops[active]
            states = states[active]
        for start, stop, state in zip(
            (positions - depth).tolist(), stops.tolist(), states.tolist(), strict=True
        ):
            self._finish_word(
                symbols[start:stop], last_tokens[start:stop], depth, state
            )
        return last_tokens

    def _finish_word(
        self, symbols: np.ndarray, last_tokens: np.ndarray, start: int, state: int
    ) -> None:
        automaton = self._automaton
        advance = functools.lru_cache(1 << 16)(automaton.advance_one)
        is_compatible = functools.lru_cache(1 << 16)(self._compatible_one)
        for pos in range(start, len(symbols)):
            state = advance(state, symbols.item(pos))
            token = automaton.longest.item(state)
            while (prev := pos - self._length.item(token)) >= 0 and not is_compatible(
                last_tokens.item(prev), token
            ):
                token = automaton.shorter.item(token)
            last_tokens[pos] = token

    def _compatible(
        self, lefts: np.ndarray, rights: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below the limit crosses the boundary between two tokens while they are built.

        Merges are undone in reverse order. At each step, the pair at the boundary must not have an earlier merge.
        Merges of equal rank apply left to right, so a tie counts against the right token only.
        """
        is_compatible = np.ones(len(lefts), bool)
        pair_indices = np.arange(len(lefts))
        while len(pair_indices):
            boundary_ranks = self._pairs.get_indexer(lefts * self._tokens + rights)
            crosses_boundary = (boundary_ranks != _NONE) & (
                boundary_ranks < rank_limits
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            left_ranks = self._rank[lefts]
            right_ranks = self._rank[rights]
            active = np.flatnonzero(
                ~crosses_boundary & (np.maximum(left_ranks, right_ranks) != _NONE)
            )
            undo_left = (left_ranks > right_ranks)[active]
            rank_limits = np.maximum(left_ranks, right_ranks + 1)[active]
            pair_indices = pair_indices[active]
            lefts = lefts[active]
            rights = rights[active]
            lefts = np.where(undo_left, self._right[lefts], lefts)
            rights = np.where(undo_left, rights, self._left[rights])
        return is_compatible

    def _compatible_one(self, left: int, right: int) -> bool:
        rank_limit = len(self._pairs)
        while (
            pair := left * self._tokens + right
        ) not in self._pairs or self._pairs.get_loc(pair) >= rank_limit:
            left_rank = self._rank.item(left)
            right_rank = self._rank.item(right)
            if left_rank > right_rank:
                left = self._right.item(left)
                rank_limit = left_rank
            elif right_rank != _NONE:
                right = self._left.item(right)
                rank_limit = right_rank + 1
            else:
                return True
        return False
