import random
from fractions import Fraction
from itertools import combinations

import pytest

from salesmart.llm import jobs
from salesmart.llm.jaccard_join import drop_near_duplicates, similarity_components
from tests.llm.corpora import (
    corpus_sort_key,
    documents,
    apply_random_edits,
    edge_case_documents,
    random_words,
)
from tests.support import sort_rows, rows


def brute_force(corpus, width, threshold):
    corpus = sorted(corpus, key=lambda row: corpus_sort_key(row[0]))
    words = [(text or "").encode().lower().split() for _, text in corpus]
    shingles = [
        {
            tuple(text[i : i + width])
            for i in range(max(len(text) - width + 1, bool(text)))
        }
        for text in words
    ]
    labels = list(range(len(shingles)))
    for left, right in combinations(labels[:], 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left]) + len(shingles[right]) - overlap
        ) >= Fraction(str(threshold)):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return sort_rows(
        (row[0], len(tokens), corpus[i][0])
        for row, tokens, i in zip(corpus, shingles, labels, strict=True)
    )


def make_near_duplicates():
    """Generate clusters of edited and truncated documents, so that many pairs lie near any similarity threshold."""
    rng, texts = random.Random(1), []
    for cluster in range(6):
        members = [random_words(cluster, 40 + 35 * cluster) + random_words(99, 30)]
        for seed in range(45):
            parent = rng.choice(members)
            members.append(
                apply_random_edits(parent, 100 * cluster + seed, rng.randrange(1, 5))[
                    rng.randrange(6) :
                ]
            )
        texts += map(" ".join, members)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_edge_case_rows(spark):
    corpus = [*edge_case_documents(), (5, "same id"), (5, "other text")]
    assert rows(similarity_components(documents(spark, corpus))) == brute_force(
        corpus, 5, 0.8
    )


@pytest.mark.parametrize(
    ("width", "threshold", "tile_tokens"),
    [(4, 0.85, 1 << 17), (4, 0.85, 300), (2, 0.9, 1500)],
)
def test_components_match_brute_force_for_any_tile_size(
    spark, width, threshold, tile_tokens
):
    expected = brute_force(make_near_duplicates(), width, threshold)
    assert 12 < len({component for _, _, component in expected}) < 200
    assert (
        rows(
            similarity_components(
                documents(spark, make_near_duplicates()), width, threshold, tile_tokens
            )
        )
        == expected
    )


def test_threshold_is_inclusive(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    corpus = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    components_df = similarity_components(
        documents(spark, corpus), shingle_words=1, threshold=0.85
    )
    assert rows(components_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_keeps_one_complete_row_per_component(spark):
    corpus_df = documents(spark, edge_case_documents())
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes
    assert rows(deduped_df, "doc_id") == sort_rows(
        {row[2:] for row in brute_force(edge_case_documents(), 5, 0.8)}
    )


def test_empty_input(spark):
    assert rows(similarity_components(documents(spark, []))) == []


def test_job_matches_brute_force(spark, small_extracts):
    corpus = rows(jobs.read_table(spark, small_extracts, "documents"), "doc_id", "text")
    assert rows(jobs.similar_documents(spark, small_extracts)) == brute_force(
        corpus, 4, 0.85
    )
