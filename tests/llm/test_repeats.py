"""Test removal of repeated passages and strings against a brute-force implementation."""

import hashlib
import random
from itertools import groupby

import pytest

from salesmart.llm import jobs, repeats
from salesmart.llm.substring_dedup import remove_repeated_passages
from salesmart.llm.suffix_dedup import remove_repeated_strings
from salesmart.sql import load_query
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    corpus_sort_key,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
    records,
)
from tests.support import assert_matches_sql, sort_rows, rows


def brute_force(corpus, tokenize, window, within_documents):
    """Return the retained symbols, removed spans and original symbol count for each document ID."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(corpus), key=lambda row: corpus_sort_key(row[0])):
        symbols, doc_passages = tokenize((text or "").encode()), set()
        removed = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            passage = symbols[start : start + window]
            if passage in seen:
                removed[start : start + window] = [True] * window
            (seen if within_documents else doc_passages).add(passage)
        seen |= doc_passages
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(symbols)), removed.__getitem__)
            if is_removed
        ]
        retained = [
            symbol
            for symbol, is_removed in zip(symbols, removed, strict=True)
            if not is_removed
        ]
        results[doc_id] = (
            retained,
            [{"start": run[0], "stop": run[-1] + 1} for run in runs],
            len(symbols),
        )
    return results


def assert_same_rows(actual, corpus):
    expected = sort_rows((doc_id, text is None) for doc_id, text in corpus)
    assert sort_rows((row["doc_id"], row["text"] is None) for row in actual) == expected
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def check_passages(spark, corpus, window, **options):
    expected = brute_force(corpus, lambda data: tuple(data.split()), window, False)
    actual = records(
        remove_repeated_passages(documents(spark, corpus), window, **options)
    )
    assert_same_rows(actual, corpus)
    for row in actual:
        kept_words, spans, n_words = expected[row["doc_id"]]
        assert ((row["text"] or "").encode().split(), row["removed_spans"]) == (
            kept_words,
            spans,
        )
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(kept_words),
        )


def check_strings(spark, corpus, window, **options):
    expected = brute_force(corpus, bytes, window, True)
    actual = records(
        remove_repeated_strings(documents(spark, corpus), window, **options)
    )
    assert_same_rows(actual, corpus)
    for row in actual:
        kept_bytes, spans, n_bytes = expected[row["doc_id"]]
        assert (row["kept_bytes"], row["removed_spans"]) == (bytes(kept_bytes), spans)
        assert (row["n_bytes"], row["n_removed"]) == (
            n_bytes,
            n_bytes - len(kept_bytes),
        )


PARAMETRIZE_CHECKS = pytest.mark.parametrize(
    ("check", "window"), [(check_passages, 50), (check_strings, 100)]
)


@PARAMETRIZE_CHECKS
def test_edge_case_rows(spark, many_partitions, check, window):
    check(spark, edge_case_documents(), window)


@PARAMETRIZE_CHECKS
def test_empty_input(spark, check, window):
    check(spark, [], window)


@PARAMETRIZE_CHECKS
def test_cluster_larger_than_shard_requires_multiple_passes(
    spark, monkeypatch, check, window
):
    search_calls = []
    original_search = repeats._search
    monkeypatch.setattr(
        repeats,
        "_search",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    base = random_words(7, 130)
    check(
        spark,
        [(n, " ".join(apply_random_edits(base, n % 45, 1))) for n in range(90)],
        window,
        **shard_options(check, 40 * window),
    )
    assert len(search_calls) > 1


@pytest.mark.parametrize("check", [check_passages, check_strings])
def test_random_repeats_over_small_alphabet(spark, many_partitions, check):
    rng = random.Random(3)
    corpus = [
        (n, " ".join(rng.choices("ab", [3, 1], k=rng.randrange(60)))) for n in range(80)
    ]
    check(spark, corpus, 14 if check is check_passages else 27)


def shard_options(check, shard_size):
    return {"shard_words" if check is check_passages else "shard_bytes": shard_size}


def test_splitting_multibyte_character_leaves_valid_text(spark):
    # The two accented characters share their first UTF-8 byte, so the repeat ends mid-character.
    deduped_df = remove_repeated_strings(
        documents(spark, [(1, "0123456789é"), (2, "<0123456789è>")]), min_bytes=10
    )
    assert rows(deduped_df, "doc_id", "text", "kept_bytes")[1] == (2, "<>", b"<\xa8>")


def test_rows_with_same_id_and_different_text(spark):
    shared_text = " ".join(random_words(8, 60))
    corpus_df = documents(spark, [(1, f"a {shared_text}"), (1, f"b {shared_text}")])
    assert rows(remove_repeated_passages(corpus_df), "n_removed") == [(0,), (0,)]
    assert rows(remove_repeated_strings(corpus_df), "n_removed") == [
        (0,),
        (len(shared_text.encode()) + 1,),
    ]


def test_passage_job_matches_sql(spark, small_extracts):
    assert_matches_sql(
        jobs.repeated_passages(spark, small_extracts),
        small_extracts,
        load_query("repeated_passages"),
    )


def test_string_job_matches_brute_force(spark, small_extracts):
    corpus = rows(jobs.read_table(spark, small_extracts, "documents"), "doc_id", "text")
    assert rows(jobs.repeated_strings(spark, small_extracts)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(bytes(kept_bytes)).hexdigest(),
        )
        for doc_id, (kept_bytes, spans, n_bytes) in brute_force(
            corpus, bytes, 100, True
        ).items()
    ]
