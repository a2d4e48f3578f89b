"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays.

Each character is encoded as a 16-bit symbol, and each 4-gram is packed into one integer with its last symbol in the
highest bits. A right shift therefore shortens an n-gram's history, and a bit mask extracts its context.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from salesmart.llm.arrays import find_sorted, splitmix64, sizes_to_offsets
from salesmart.llm.text import CodePointTable, to_code_points

NGRAM_ORDER = 4
SYMBOL_BITS = 16

_SEPARATOR = ord(" ")
_LETTER_FLAG = 1 << SYMBOL_BITS
_SURROGATES = range(0xD800, 0xE000)
_FALLBACK_DISCOUNT = 0.75


class NgramExtractor:
    """Extracts n-grams of lowercase letters and marks, collapsing each run of other characters to one separator."""

    def __init__(self) -> None:
        self._table = CodePointTable(_encode_character)

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each symbol and the per-text offsets. Texts without letters have no n-grams."""
        padding = NGRAM_ORDER - 1
        code_points, offsets = to_code_points(
            [f"{' ' * padding}{text} " for text in texts]
        )
        starts = offsets[:-1]
        encoded = self._table(code_points)
        is_word_char = encoded != _SEPARATOR
        is_scored = is_word_char | np.append(False, is_word_char[:-1])
        is_scored &= np.repeat(
            np.maximum.reduceat(encoded, starts) >= _LETTER_FLAG, np.diff(offsets)
        )
        keep_mask = is_scored.copy()
        keep_mask[starts[:, None] + np.arange(padding)] = True
        symbols = encoded.astype("<u2")[keep_mask]
        ngrams = np.ndarray(
            len(symbols) - padding, "<u8", symbols, strides=symbols.strides
        )
        sizes = [
            np.count_nonzero(is_scored[start:stop])
            for start, stop in zip(starts, offsets[1:], strict=True)
        ]
        return ngrams[is_scored[keep_mask][padding:]], sizes_to_offsets(sizes)


def _encode_character(character: str) -> int:
    if unicodedata.category(character)[0] not in "LM":
        return _SEPARATOR
    code_point = ord(character.lower()[0])
    # Surrogates never occur in the text, so the rare letters beyond 16 bits can be hashed into that range.
    symbol = (
        code_point
        if code_point < _LETTER_FLAG
        else _SURROGATES[code_point % len(_SURROGATES)]
    )
    return symbol | _LETTER_FLAG if character.isalpha() else symbol


@dataclass(frozen=True)
class HashArray:
    """A lookup table of values sorted by key hash and retrieved by binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = splitmix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices, found = find_sorted(self.hashes, splitmix64(keys))
        return np.where(found, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights (``leftovers``), by order from 1 up."""

    shares: Sequence[HashArray]
    leftovers: Sequence[HashArray]

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, order: int = NGRAM_ORDER
    ) -> "CharacterModel":
        """Estimate a model from all distinct n-grams of the given order. Lower orders use continuation counts."""
        if not order:
            return cls([], [])
        backoff_model = cls.estimate(
            *np.unique(ngrams >> np.uint64(SYMBOL_BITS), return_counts=True), order - 1
        )
        _, context_ids = np.unique(
            _extract_contexts(ngrams, order), return_inverse=True
        )
        discount = estimate_discount(
            np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)
        )
        return backoff_model.extended(
            ngrams, counts, np.bincount(context_ids, counts)[context_ids], discount
        )

    def extended(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        discount: float,
    ) -> "CharacterModel":
        """Return the model extended with some or all n-grams of the next order, given their unpruned context totals.

        The probability mass of pruned n-grams goes to the next lower order, so probabilities still sum to one.
        """
        if not len(ngrams):
            return self
        contexts = _extract_contexts(ngrams, len(self.shares) + 1)
        contexts, first_indices, context_ids = np.unique(
            contexts, return_index=True, return_inverse=True
        )
        backoff_mass = (
            totals[first_indices]
            - np.bincount(context_ids, counts)
            + discount * np.bincount(context_ids)
        )
        return CharacterModel(
            [*self.shares, HashArray.of(ngrams, (counts - discount) / totals)],
            [
                *self.leftovers,
                HashArray.of(contexts, backoff_mass / totals[first_indices]),
            ],
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of the last symbol of each 4-gram."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted, backoff) in enumerate(
            zip(self.shares, self.leftovers, strict=True), 1
        ):
            suffixes = ngrams >> np.uint64(SYMBOL_BITS * (NGRAM_ORDER - order))
            probability = (
                discounted.get(suffixes, 0)
                + backoff.get(_extract_contexts(suffixes, order), 1) * probability
            )
        return -np.log2(probability)


def context_mask(order: int) -> int:
    return (1 << SYMBOL_BITS * (order - 1)) - 1


def _extract_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64(context_mask(order))


def estimate_discount(singletons: int, doubletons: int) -> float:
    """Estimate the discount for one order from the number of n-grams seen exactly once and exactly twice."""
    return (
        singletons / (singletons + 2 * doubletons)
        if singletons and doubletons
        else _FALLBACK_DISCOUNT
    )
