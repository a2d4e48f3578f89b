"""Test suffix arrays, wavelet trees and the FM-index against brute-force implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.arrays import component_labels, sizes_to_offsets
from salesmart.llm.fm_index import FMIndex, WaveletTree
from salesmart.llm.suffixes import (
    longest_previous_factors,
    build_suffix_array,
    append_terminators,
)
from salesmart.llm.text import Words

TEXTS = st.lists(
    st.lists(st.integers(0, 3), min_size=1, max_size=30), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(max_examples=200, deadline=None, database=None)


def flatten_texts(texts):
    return np.unique(np.concatenate(texts), return_inverse=True)[1], sizes_to_offsets(
        [len(text) for text in texts]
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_suffix_order_and_longest_previous_factors(texts):
    text, _ = append_terminators(*flatten_texts(texts))
    suffixes = [text[start:].tolist() for start in range(len(text))]
    assert [suffixes[start] for start in build_suffix_array(text)] == sorted(suffixes)
    assert longest_previous_factors(text).tolist() == [
        max(
            (len(commonprefix([suffix, earlier])) for earlier in suffixes[:start]),
            default=0,
        )
        for start, suffix in enumerate(suffixes)
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_matching_statistics_use_only_earlier_texts(texts):
    ranks = np.arange(len(texts)) * 5 % 4
    expected = [
        max(
            (
                len(commonprefix([text[start:], other[i:]]))
                for other in earlier_texts
                for i in range(len(other))
            ),
            default=0,
        )
        for text, rank in zip(texts, ranks, strict=True)
        for earlier_texts in [
            [
                other
                for other, other_rank in zip(texts, ranks, strict=True)
                if other_rank < rank
            ]
        ]
        for start in range(len(text))
    ]
    assert (
        FMIndex(*flatten_texts(texts), ranks)
        .matching_statistics(*flatten_texts(texts), ranks)
        .tolist()
        == expected
    )


def test_wavelet_tree_rank_queries_and_entropy_size_bound():
    rng = np.random.default_rng(0)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    queries = rng.integers(len(counts), size=300)
    positions = rng.integers(len(symbols) + 1, size=(1, 300))
    expected = [
        (symbols < s).sum() + (symbols[:pos] == s).sum()
        for s, pos in zip(queries, positions[0], strict=True)
    ]
    assert tree.sorted_places(queries, positions)[0].tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        tree.size_in_bits < entropy + len(symbols) < len(symbols) * np.log2(len(counts))
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("ab\0é \n\x0b\x1c", max_size=40).map(str.encode), max_size=5))
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(texts, pa.binary()))
    expected = [word for text in texts for word in text.split()]
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    assert [
        words.data[start:stop].tobytes()
        for start, stop in zip(words.starts, words.stops, strict=True)
    ] == expected
    for codes in (words.hashes(), words.numbers()):
        assert (
            len(set(codes))
            == len(set(expected))
            == len(set(zip(codes, expected, strict=True)))
        )


def test_component_labels_on_shuffled_path_graph():
    path = np.random.default_rng(0).permutation(np.arange(2, 500))
    assert component_labels(501, path[1:], path[:-1]).tolist() == [
        0,
        1,
        *[2] * 498,
        500,
    ]
