"""Byte-pair encoding (BPE) and decoding of documents, with token ids that match the tokenizers library.

Both are map-only operations. Each task encodes a distinct word once and keeps a bounded cache of the results. Only the
vocabulary, a few megabytes, is shipped to tasks.
"""

import json
import os
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from salesmart.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    iter_slices,
    struct_array,
)
from salesmart.llm.frames import (
    nest_rows,
    text_bytes,
    unnest_rows,
    limit_arrow_batch_size,
)
from salesmart.llm.merges import MergeModel, byte_characters
from salesmart.llm.pretokenizer import Pretokenizer, SplitRules
from salesmart.llm.text import decoded

_MAX_CACHE_BYTES = 4 << 20
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. ``spellings`` maps each id to its bytes, and ``separator`` joins decoded tokens."""

    rules: SplitRules
    model: MergeModel
    special_ids: Mapping[str, int]
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizers library JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        unsupported_options = [
            model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS
        ]
        unsupported_options += [
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        id_to_bytes = {
            token_id: (
                text.translate(char_to_byte).encode("latin-1")
                if decoder
                else text.encode()
            )
            for text, token_id in model["vocab"].items()
            if text not in special_ids
        } | {token_id: text.encode() for text, token_id in special_ids.items()}
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            SplitRules.of(config),
            MergeModel(model["vocab"], merges, model.get("end_of_word_suffix") or ""),
            special_ids,
            pa.array(
                [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
                pa.binary(),
            ),
            b"" if decoder else b" ",
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids, offsets = flatten_lists(ids)
        flat_ids = flat_ids.fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        if token_bytes.null_count:
            offsets = sizes_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            token_bytes = token_bytes.drop_null()
        return pa.array(
            decoded(pc.binary_join(list_array(token_bytes, offsets), self.separator)),
            pa.string(),
        )


class Encoder:
    """Encodes batches of text within one task, caching the token ids of each word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pretokenizer = Pretokenizer(vocabulary.rules)
        longest_first = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts, and their offsets. Special token strings map to their own ids."""
        split_texts = [self._special.split(text) for text in texts]
        words, word_offsets = self._pretokenizer.split(
            [segment for parts in split_texts for segment in parts[::2]]
        )
        words = words.dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._word_ids(words.dictionary).take(words.indices)
        )
        ids = ids.to_numpy()
        segment_offsets = id_offsets[word_offsets]

        special_ids = [
            self._vocabulary.special_ids[token]
            for parts in split_texts
            for token in parts[1::2]
        ]
        special_offsets = sizes_to_offsets([len(parts) // 2 for parts in split_texts])
        first_segments = special_offsets + np.arange(len(texts) + 1)
        if special_ids:
            ids = np.insert(
                ids, np.delete(segment_offsets, first_segments), special_ids
            )
        return ids, segment_offsets[first_segments] + special_offsets

    def _word_ids(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(indices < 0)
        new_words = words.take(cache_misses)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                list_array(*self._vocabulary.model.encode(*flatten_bytes(new_words))),
            ]
        )
        indices[cache_misses] = np.arange(len(self._known_ids), len(ids))
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(indices)


def encode(
    documents: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, without truncation, padding or extra tokens. Null text yields no ids.

    ``with_decoded`` also adds the ``decoded`` column from ``decode``, avoiding a second round trip to Python.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @arrow_udf("ids array<int>, decoded string" if with_decoded else "ids array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for chunk in iter_slices(texts):
                ids = list_array(*encoder(decoded(texts[chunk])))
                yield (
                    struct_array(ids=ids, decoded=vocabulary.decode(ids))
                    if with_decoded
                    else struct_array(ids=ids)
                )

    # Marked nondeterministic so that a filter on the result does not make Spark encode every text twice.
    encoded = nest_rows(documents, tokens=tokenize.asNondeterministic()(text_bytes()))
    return unnest_rows(
        encoded, **{name: col("tokens")[name] for name in tokenize.returnType.names}
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``ids`` with special tokens. Null lists, null ids and unknown ids yield no text.

    If the tokenizer file specifies no decoder, the raw token strings are joined with spaces.
    """
    limit_arrow_batch_size(df.sparkSession)

    @arrow_udf("string")
    def detokenize(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", detokenize("ids"))
