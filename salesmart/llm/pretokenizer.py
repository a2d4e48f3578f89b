"""Batched text normalisation and pre-tokenization for byte-pair encoding (BPE).

The two common split patterns are implemented as vectorised array operations. Character classes (letter, number,
whitespace) and normalised forms are looked up in the tokenizers library and cached per code point, so this module and
the library always use the same Unicode tables.
"""

import json
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

from salesmart.llm.arrays import binary_array, sizes_to_offsets
from salesmart.llm.text import CodePointTable, to_code_points

# Split pattern for tokenizers that drop whitespace, and the contraction suffixes shared by both patterns.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CLASS_PATTERNS = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
_HANGUL_JAMO = range(0x1100, 0x1200)
_NEEDS_CONTEXT = 0x110000


@dataclass(frozen=True)
class SplitRules:
    """Pre-tokenizer config. Words keep a leading space if ``keeps_spaces``; otherwise drop spaces and split digits."""

    keeps_spaces: bool
    normalizer: Mapping[str, Any] | None

    @classmethod
    def of(cls, config: Mapping[str, Any]) -> "SplitRules":
        """Parse the rules from a tokenizer config. Raise ``ValueError`` if they cannot be reproduced exactly."""
        *splits, byte_level = _steps(config["pre_tokenizer"], "pretokenizers") or [{}]
        keeps_spaces = byte_level.get("use_regex", True)
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        is_byte_level = (
            byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]
        )
        if not is_byte_level or splits != ([] if keeps_spaces else [word_split]):
            raise ValueError(f"unsupported pre-tokenizer: {config['pre_tokenizer']}")
        supported_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
        if not keeps_spaces:
            supported_steps.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        if any(
            step not in supported_steps
            for step in _steps(config["normalizer"], "normalizers")
        ):
            raise ValueError(f"unsupported normalizer: {config['normalizer']}")
        return cls(keeps_spaces, config["normalizer"])


def _steps(
    component: Mapping[str, Any] | None, sequence_field: str
) -> list[Mapping[str, Any]]:
    return component.get(sequence_field, [component]) if component else []


class Pretokenizer:
    def __init__(self, rules: SplitRules):
        self._keeps_spaces = rules.keeps_spaces
        stub_config = {
            "normalizer": rules.normalizer,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._normalizer = Tokenizer.from_str(json.dumps(stub_config)).normalizer
        self._erasers = {
            class_id: Replace(Regex(pattern), "")
            for class_id, pattern in _CLASS_PATTERNS.items()
        }
        self._classes = CodePointTable(self._class_of, np.int8)
        self._normal_forms = CodePointTable(self._normal_form)

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and each text's offset into it."""
        codes, offsets = self._normalized(texts)
        classes = self._classes(codes)
        starts = np.flatnonzero(self._word_starts(codes, classes, offsets))
        data = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        character_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        words = binary_array(data, character_starts[starts])
        offsets = np.searchsorted(starts, offsets)
        if self._keeps_spaces:
            return words, offsets
        non_space_mask = classes[starts[:-1]] != _SPACE
        return words.filter(non_space_mask), sizes_to_offsets(non_space_mask)[offsets]

    def _normalized(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = to_code_points(texts)
        if self._normalizer is None:
            return codes, offsets
        normalized_codes = self._normal_forms(codes).astype("<u4")
        fallback_rows = set(
            np.searchsorted(
                offsets, np.flatnonzero(normalized_codes == _NEEDS_CONTEXT), "right"
            )
            - 1
        )
        if not fallback_rows:
            return normalized_codes, offsets

        def normalize_text(index: int) -> str:
            if index in fallback_rows:
                return self._normalizer.normalize_str(texts[index])
            return (
                normalized_codes[offsets[index] : offsets[index + 1]]
                .tobytes()
                .decode("utf-32-le")
            )

        return to_code_points([normalize_text(index) for index in range(len(texts))])

    def _word_starts(
        self, codes: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask marking the start of each word or whitespace run, plus the end of the input."""
        is_text_start = np.zeros(len(codes) + 1, bool)
        is_text_start[offsets] = True
        is_start = is_text_start.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        if self._keeps_spaces:
            # Split off the last whitespace character before a word, and attach it to the word if it is a plain space.
            is_last_space = (
                (classes[:-1] == _SPACE)
                & (classes[1:] != _SPACE)
                & ~is_text_start[1:-1]
            )
            is_start[:-2] |= is_last_space
            is_start[1:-1] &= ~(is_last_space & (codes[:-1] == ord(" ")))
        else:
            is_start[:-1] |= classes == _NUMBER

        apostrophes = np.flatnonzero(is_start[:-1] & (codes == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[codes[matches + distance] == ord(letter)]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _class_of(self, char: str) -> int:
        return next(
            (
                class_id
                for class_id, remover in self._erasers.items()
                if not remover.normalize_str(char)
            ),
            _OTHER,
        )

    def _normal_form(self, char: str) -> int:
        normalized = self._normalizer.normalize_str(char)
        category = unicodedata.category(char)
        may_combine = (
            category.startswith("M") or category == "Cn" or ord(char) in _HANGUL_JAMO
        )
        return (
            _NEEDS_CONTEXT if may_combine or len(normalized) != 1 else ord(normalized)
        )
