"""Test BPE encoding and decoding, using the tokenizers library as the reference implementation."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE

from salesmart.llm import jobs
from salesmart.llm.arrays import flatten_bytes, list_array
from salesmart.llm.bpe import Encoder, Vocabulary, decode, encode
from salesmart.llm.merges import MergeModel, byte_characters
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    records,
)
from tests.support import rows

PARAMETRIZE_VOCABULARIES = pytest.mark.parametrize(
    "name", [jobs.BYTE_VOCABULARY, jobs.WORD_VOCABULARY]
)
FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\u00a0\u2003\u3000'''.-=stmdaeS1²٣ΣİßéÅ\u0301\u0323\u0338\u1100\u1161\u11a8語😀\u0958\U0002f800",
    *(
        "  ",
        "re",
        "ve",
        "ll",
        "'s",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def assert_matches_reference(vocabulary, reference, texts):
    ids = list_array(*Encoder(vocabulary)(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    for text, actual_ids, expected_ids in zip(
        texts, ids.to_pylist(), expected, strict=True
    ):
        assert actual_ids == expected_ids, repr(text[:80])
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@PARAMETRIZE_VOCABULARIES
def test_edge_case_characters_and_long_words_match_reference(
    vocabularies, library_tokenizers, name
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += [char * count for char in "a-= " for count in range(70)]
    texts += ["a" * 50_001, "".join(rng.choices("etaoin", k=5000))]
    assert_matches_reference(vocabularies[name], library_tokenizers[name], texts)


@PARAMETRIZE_VOCABULARIES
@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=20))
def test_arbitrary_text_matches_reference(
    vocabularies, library_tokenizers, name, texts
):
    assert_matches_reference(vocabularies[name], library_tokenizers[name], texts)


@pytest.mark.parametrize("seed", range(10))
def test_random_merges_with_unreachable_tokens_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {
        token: token_id for token_id, token in enumerate(byte_characters() + tokens[2:])
    }
    words = ["".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(150)]
    ids = list_array(
        *MergeModel(vocabulary, merges).encode(*flatten_bytes(pa.array(words)))
    )
    reference = BPE(vocabulary, merges)
    assert ids.to_pylist() == [
        [token.id for token in reference.tokenize(word)] for word in words
    ]


def test_edge_case_documents_round_trip(spark, vocabulary):
    actual = records(
        decode(encode(documents(spark, edge_case_documents()), vocabulary), vocabulary)
    )
    assert len(actual) == len(edge_case_documents())
    assert all(
        row["decoded"] == (row["text"] or "")
        and all(row[name] == name for name in CONFLICTING_COLUMNS)
        for row in actual
    )
    assert rows(encode(documents(spark, []), vocabulary)) == []


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [64, None, -5, 10**6, 65]), (3, [127])], "n int, ids array<int>"
    )
    assert rows(decode(ids_df, vocabulary), "n", "decoded") == [
        (1, ""),
        (2, "ab"),
        (3, "\ufffd"),
    ]


def test_load_rejects_unsupported_normalizer(library_tokenizers, tmp_path):
    config = json.loads(library_tokenizers[jobs.BYTE_VOCABULARY].to_str()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="normalizer"):
        Vocabulary.load("other.json", str(tmp_path))


def test_token_digests_job_matches_reference(spark, small_extracts, library_tokenizers):
    reference = library_tokenizers[jobs.WORD_VOCABULARY]
    expected = []
    for doc_id, text in rows(
        jobs.read_table(spark, small_extracts, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert rows(jobs.token_digests(spark, small_extracts)) == expected
