import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, xxhash64

from salesmart.llm import jobs
from salesmart.llm.kneser_ney import CharacterModel, NgramExtractor
from salesmart.llm.language_id import LanguageIdentifier
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_documents,
    records,
)
from tests.support import rows

TEXT = "the rain in spain stays mainly in the plain and the train is in the rain "


@pytest.fixture(scope="module")
def corpus(spark, medium_extracts):
    return jobs.read_table(spark, medium_extracts, "documents")


@pytest.fixture(scope="module")
def identifier(corpus):
    return LanguageIdentifier.fit(corpus.where("doc_id % 2 = 0 AND lang != 'de'"))


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-16
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return backoff_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def test_model_matches_interpolated_kneser_ney():
    def get_ngrams(text):
        return [f"   {text}"[i : i + 4] for i in range(len(text))]

    extractor = NgramExtractor()
    model = CharacterModel.estimate(
        *np.unique(extractor([TEXT])[0], return_counts=True)
    )
    query_ngrams = extractor(["...The MAIN, 12 zebras"])[0]
    expected = [
        -math.log2(reference_probability(Counter(get_ngrams(TEXT)), ngram))
        for ngram in get_ngrams("the main zebras ")
    ]
    assert model.bits(query_ngrams) == pytest.approx(expected, abs=1e-5)
    continuations = query_ngrams[5] & np.uint64(2**48 - 1) | np.arange(
        2**16, dtype=np.uint64
    ) << np.uint64(48)
    assert np.exp2(-model.bits(continuations)).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, corpus, medium_extracts):
    predictions = records(
        jobs.document_languages(spark, medium_extracts)
        .where("held_out")
        .join(corpus, "doc_id")
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.97
    assert np.mean([row["rejected"] for row in predictions]) <= 0.03
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_rejects_unknown_language_and_noise(spark, corpus, identifier):
    predictions_df = identifier.predict(
        corpus.where("doc_id % 2 = 1 AND n_chars > 300")
    )
    rejection_rates = dict(
        rows(predictions_df.groupBy("lang").agg(avg(col("rejected").cast("int"))))
    )
    assert rejection_rates.pop("de") > 0.9 and max(rejection_rates.values()) < 0.1
    # Deliberate gibberish.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz ", k=500))
    assert rows(identifier.predict(documents(spark, [(1, noise)])), "rejected") == [
        (True,)
    ]


def test_edge_case_rows(spark, identifier):
    texts = [*edge_case_documents(), (900, "12 ² \u0301 😀"), (901, "\U00020000")]
    predictions = records(
        identifier.predict(documents(spark, texts).withColumn("score", lit("stale")))
    )
    assert len(predictions) == len(texts)
    for row in predictions:
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in identifier.models and 1 / 3 <= row["score"] <= 1
        else:
            assert (
                row["lang_pred"],
                row["score"],
                row["cross_entropy"],
                row["rejected"],
            ) == ("und", 0, None, True)


def test_fit_on_minimal_or_empty_training_data(spark):
    train_data = [("abc", "b"), ("abc", "a"), (None, "c"), ("123", "d"), ("xyz", None)]
    train_data = spark.createDataFrame(train_data, "text string, lang string")
    query_df = documents(spark, [(1, "abc")])
    assert rows(
        LanguageIdentifier.fit(train_data).predict(query_df), "lang_pred", "score"
    ) == [("a", 0.5)]
    empty_identifier = LanguageIdentifier.fit(train_data.limit(0))
    assert rows(empty_identifier.predict(query_df), "lang_pred", "rejected") == [
        ("und", False)
    ]
    assert rows(empty_identifier.predict(documents(spark, []))) == []


def test_duplicate_training_rows_do_not_change_predictions(spark, corpus, identifier):
    train_df = corpus.where("doc_id % 2 = 0 AND lang != 'de'")
    spanish_df = train_df.where("lang = 'es' AND n_chars > 500")
    is_held_out = xxhash64("text") % 8 == 0
    held_out_doc, train_doc = (
        spanish_df.where(cond).orderBy("doc_id").limit(1)
        for cond in (is_held_out, ~is_held_out)
    )
    refitted = LanguageIdentifier.fit(
        train_df.union(
            held_out_doc.union(train_doc).crossJoin(spark.range(500).select())
        )
    )
    assert refitted.calibration == identifier.calibration
    output_cols = ("doc_id", "lang_pred", "cross_entropy", "rejected")
    assert rows(refitted.predict(corpus), *output_cols) == rows(
        identifier.predict(corpus), *output_cols
    )


def test_prediction_uses_calibrated_models(corpus, identifier):
    calibration_df = (
        corpus.where("doc_id % 2 = 0 AND xxhash64(text) % 8 = 0")
        .select("lang", "text")
        .distinct()
    )
    predictions = (
        identifier.predict(calibration_df).where("lang = lang_pred").toPandas()
    )
    medians = (
        predictions.groupby("lang")["cross_entropy"]
        .quantile(0.5, interpolation="lower")
        .to_dict()
    )
    assert identifier.calibration.usual_entropy == pytest.approx(medians, abs=1 / 32)


def test_fits_language_with_only_held_out_texts(corpus):
    is_held_out = xxhash64("text") % 8 == 0
    fitted = LanguageIdentifier.fit(corpus.where((col("lang") != "de") | is_held_out))
    assert set(fitted.models) - set(fitted.calibration.usual_entropy) == {"de"}


def test_models_respect_max_grams(corpus):
    pruned = LanguageIdentifier.fit(corpus, max_grams=4000)
    assert (
        3000
        < sum(len(model.shares[-1].hashes) for model in pruned.models.values())
        <= 4000
    )
    assert (
        pruned.predict(corpus).where("lang = lang_pred").count()
        >= 0.97 * corpus.count()
    )


@pytest.mark.parametrize("max_grams", [0, 20])
def test_pruned_model_is_estimated_from_all_ngrams(spark, max_grams):
    text = f"{TEXT} 말을 말한 말을"
    ngrams, counts = np.unique(NgramExtractor()([text])[0], return_counts=True)
    full_model = CharacterModel.estimate(ngrams, counts)
    train_df = spark.createDataFrame([(text, "en")], "text string, lang string")
    pruned_model = LanguageIdentifier.fit(train_df, max_grams=max_grams).models["en"]

    def get_entries(arrays):
        return [
            set(zip(array.hashes.tolist(), array.values.tolist(), strict=True))
            for array in arrays
        ]

    assert get_entries(pruned_model.shares[:3]) == get_entries(full_model.shares[:3])
    assert get_entries(pruned_model.leftovers[:3]) == get_entries(
        full_model.leftovers[:3]
    )
    retained = set().union(*get_entries(pruned_model.shares[3:]))
    assert (
        max_grams / 2 <= len(retained) <= max_grams
        and retained < get_entries(full_model.shares)[3]
    )
    for context in np.unique(ngrams & np.uint64(2**48 - 1)):
        continuations = context | np.arange(2**16, dtype=np.uint64) << np.uint64(48)
        assert np.exp2(-pruned_model.bits(continuations)).sum() == pytest.approx(1)
