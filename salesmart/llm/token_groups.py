"""Shingle sets, groups of similar sets, and the token-group matrix (Li, Yu and Koudas, "LES3", 2021).

A token is the 64-bit hash of a shingle, and a set is a sorted array of distinct tokens.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    binary_array,
    component_labels,
    find_sorted,
    flatten_bytes,
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
)
from salesmart.llm.text import Words


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle sets and offsets of the ASCII-lowercased texts. Short texts are padded to one shingle."""
    data, offsets = flatten_bytes(texts)
    words = Words(
        binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
    )
    counts = np.diff(words.offsets)
    padding = shingle_words - 1
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    sizes = np.maximum(counts - padding, counts > 0)
    positions = concat_ranges(
        words.offsets[:-1] + padding * np.arange(len(texts)), sizes
    )
    tokens = ngram_hashes(padded, shingle_words).view(np.int64).take(positions)
    offsets = sizes_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        tokens[start:stop].sort()
    is_duplicate = np.zeros(len(tokens) + 1, bool)
    is_duplicate[1:-1] = tokens[1:] == tokens[:-1]
    is_duplicate[offsets] = False
    return tokens[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


@dataclass(frozen=True)
class TokenMatrix:
    """Bit-packed membership matrix with one column per set and one row per token in their sorted ``union``."""

    union: np.ndarray
    bits: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "TokenMatrix":
        tokens = np.sort(np.concatenate(sets))
        union = tokens[np.append(True, tokens[1:] != tokens[:-1])]
        bits = np.zeros((len(union), -(-len(sets) // 8)), np.uint8)
        for column, tokens in enumerate(sets):
            bits[np.searchsorted(union, tokens), column // 8] |= 0x80 >> column % 8
        return cls(union, bits, np.array([len(tokens) for tokens in sets]))

    def rows_of(self, column: int) -> np.ndarray:
        return np.flatnonzero(self.bits[:, column // 8] & 0x80 >> column % 8)

    def sets(self) -> Iterator[np.ndarray]:
        return (self.union[self.rows_of(column)] for column in range(len(self.sizes)))

    def overlaps(self, query: np.ndarray) -> np.ndarray:
        rows, found = find_sorted(self.union, query)
        return np.unpackbits(self.bits[rows[found]], axis=1, count=len(self.sizes)).sum(
            axis=0, dtype=np.int64
        )

    def similar(self, query: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Flag the sets whose Jaccard similarity to the query meets the threshold, using exact arithmetic."""
        overlaps = self.overlaps(query)
        return threshold.denominator * overlaps >= threshold.numerator * (
            self.sizes + len(query) - overlaps
        )


def find_connected_groups(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[np.ndarray, TokenMatrix]]:
    """Split a block of sets into connected components by similarity. Yield each one's member indices and matrix."""
    block = TokenMatrix.of(sets)
    labels = np.zeros(1, np.int64)
    if len(sets) > 1:
        labels = component_labels(
            len(sets),
            *np.nonzero([block.similar(query, threshold) for query in sets[:-1]])
        )
    for label in np.unique(labels):
        members = np.flatnonzero(labels == label)
        yield members, (
            block
            if len(members) == len(sets)
            else TokenMatrix.of([sets[member] for member in members])
        )


def flag_prefix_tokens(
    group: TokenMatrix, frequencies: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the union's tokens in any member's long and short prefix, ordering tokens rarest first.

    If two sets are similar, the larger set's long prefix overlaps the smaller set's short prefix (Xiao et al., 2008).
    """
    in_long_prefix, in_short_prefix = np.zeros((2, len(group.union)), bool)
    for column, size in enumerate(group.sizes.tolist()):
        rows = group.rows_of(column)
        rows = rows[np.argsort(frequencies[rows], kind="stable")]
        scaled_slack = size * (threshold.denominator - threshold.numerator)
        in_long_prefix[rows[: scaled_slack // threshold.denominator + 1]] = True
        in_short_prefix[
            rows[: scaled_slack // (threshold.denominator + threshold.numerator) + 1]
        ] = True
    return in_long_prefix, in_short_prefix


def merge_linked_groups(
    groups: Sequence[TokenMatrix], components: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the ``components`` of groups that contain similar sets. Return each group's minimum component label.

    A query's overlap with a group's union is an upper bound on its overlap with any member. Members are compared only
    if that bound meets the threshold and the group is not already in the query's component.
    """
    matrix = TokenMatrix.of([group.union for group in groups])
    min_sizes = np.array([group.sizes.min() for group in groups])
    labels = components.copy()

    def find_candidate_groups(
        index: int, tokens: np.ndarray, min_size: int
    ) -> np.ndarray:
        """Return earlier groups in other components that could match a set of at least ``min_size`` of these tokens."""
        max_overlaps = matrix.overlaps(tokens)[:index]
        min_unions = (
            np.maximum(min_size, max_overlaps)
            + np.maximum(min_sizes[:index], max_overlaps)
            - max_overlaps
        )
        may_match = (
            threshold.denominator * max_overlaps >= threshold.numerator * min_unions
        )
        return np.flatnonzero(may_match & (labels[:index] != labels[index]))

    for index, group in enumerate(groups):
        if not len(find_candidate_groups(index, group.union, min_sizes[index])):
            continue
        for query in group.sets():
            for candidate in find_candidate_groups(index, query, len(query)):
                if (
                    labels[candidate] != labels[index]
                    and groups[candidate].similar(query, threshold).any()
                ):
                    min_label, max_label = sorted((labels[candidate], labels[index]))
                    labels[labels == max_label] = min_label
    return labels
