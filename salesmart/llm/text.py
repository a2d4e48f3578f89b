"""Vectorised conversion of text batches to arrays of words or code points."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from salesmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
)

_CODE_POINTS = 0x110000
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """A batch of UTF-8 texts split into words on ASCII whitespace (space and 0x09-0x0D).

    Word ``i`` is ``data[starts[i]:stops[i]]``, and ``offsets`` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = flatten_bytes(texts)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        prev_in_word = np.append(False, self._solid)
        next_in_word = np.append(self._solid, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.stops = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, text_offsets)

    def byte_ranges(
        self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty word ranges in the given rows to byte ranges in ``data``."""
        return (
            self.starts[self.offsets[rows] + starts],
            self.stops[self.offsets[rows] + stops - 1],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, consistent across batches."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            blocks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return splitmix64(
                blocks + remaining_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            )

        sizes = self.stops - self.starts
        hashes = hash_blocks(self.starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        tail_block_counts = (sizes[long_words] - 1) // 8
        starts = concat_ranges(self.starts[long_words] + 8, tail_block_counts, 8)
        tail_hashes = hash_blocks(
            starts, np.repeat(self.stops[long_words], tail_block_counts) - starts
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_block_counts)[:-1]
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as dense, zero-based ids. The ids are only valid within this batch."""
        words = binary_array(
            self.data[self._solid], sizes_to_offsets(self.stops - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy()


class CodePointTable:
    """Lookup table that applies a character function to arrays, caching its result (an int >= 0) per code point."""

    def __init__(self, char_fn: Callable[[str], int], dtype: type = np.int32):
        self._describe = char_fn
        self._values = np.full(_CODE_POINTS, -1, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        values = self._values.take(codes)
        uncached_codes = np.unique(codes[values < 0])
        if not len(uncached_codes):
            return values
        self._values[uncached_codes] = [
            self._describe(chr(code)) for code in uncached_codes
        ]
        return self._values.take(codes)


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 texts to strings, replacing malformed bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of code points and each text's offset into it."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), sizes_to_offsets(
        [len(text) for text in texts]
    )
