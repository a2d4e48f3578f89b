import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from salesmart.llm import jobs
from salesmart.llm.exact_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from salesmart.sql import load_query
from tests.llm.corpora import (
    corpus_sort_key,
    documents,
    edge_case_documents,
    random_words,
)
from tests.support import assert_matches_sql, sort_rows, rows


def brute_force(corpus):
    groups = defaultdict(list)
    for doc_id, text in sorted(corpus, key=lambda row: corpus_sort_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sort_rows(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_groups_are_exact_even_when_fingerprints_collide(spark, fingerprint_bits):
    corpus = [
        *edge_case_documents(),
        (5, "same id"),
        (5, "other text"),
        (900, " x"),
        (901, "\x0b\x0cx"),
        (None, "x"),
    ]
    assert rows(
        find_duplicate_groups(documents(spark, corpus), fingerprint_bits)
    ) == brute_force(corpus)


def test_keeps_one_complete_row_per_group(spark):
    corpus_df = documents(spark, edge_case_documents())
    deduped_df = drop_exact_duplicates(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert set(rows(deduped_df)) <= set(rows(corpus_df))
    assert rows(deduped_df, "doc_id") == [
        row[:1] for row in brute_force(edge_case_documents()) if row[3]
    ]


def test_empty_input(spark):
    assert rows(find_duplicate_groups(documents(spark, []))) == []


def test_chunks_are_bounded_and_stable_after_insertion(spark):
    text = " ".join(random_words(1, 5000))
    corpus = [
        (0, text),
        (1, f"Something new. {text}"),
        (2, "a" * 100_000),
        (3, ""),
        (4, "😀\u2028" * 300),
    ]
    chunks = dict(
        rows(
            documents(spark, corpus).select(
                "doc_id", content_defined_chunks(col("text"))
            )
        )
    )
    assert [(doc_id, "".join(parts)) for doc_id, parts in chunks.items()] == corpus
    assert len(chunks[0]) > 20 and len(set(chunks[1]) - set(chunks[0])) <= 2
    assert max(map(len, chunks[2])) <= 32_768


def test_job_matches_sql(spark, medium_extracts):
    assert_matches_sql(
        jobs.exact_duplicates(spark, medium_extracts),
        medium_extracts,
        load_query("exact_duplicates"),
    )
