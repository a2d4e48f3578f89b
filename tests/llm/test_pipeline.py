import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

import corpus_pipeline
from salesmart.llm.jobs import read_table
from salesmart.scratch import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, records
from tests.support import rows


def test_each_stage_removes_expected_injected_documents(
    spark, small_extracts, vocabulary
):
    source_df = read_table(spark, small_extracts, "documents")
    english_words = " ".join(
        text for (text,) in rows(source_df.filter("lang = 'en'"), "text")
    ).split()
    base_text, other_text = (
        " ".join(words)
        for words in np.random.default_rng(0).choice(english_words, (2, 400))
    )
    injected_texts = {
        9000: base_text,
        9001: "12345 !!!",
        9002: None,
        9003: base_text.replace(" ", "\n"),
        9004: f"{base_text} the end",
        9005: f"{other_text}|{base_text[:500]}",
        9006: base_text[:300],
    }
    injected_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), (9000, base_text)]
    ]
    docs = source_df.unionByName(spark.createDataFrame(injected_rows, source_df.schema))
    docs = docs.select(
        "*",
        *[
            lit(name).alias(name)
            for name in (*CONFLICTING_COLUMNS, "rejected", "score", "n_removed")
        ],
    )

    remaining_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, small_extracts))
        assert (
            output_df.dtypes == docs.dtypes and output_df.count() > 0.8 * docs.count()
        )
        docs = output_df
        remaining_ids.append(
            [
                doc_id - 9000
                for (doc_id,) in rows(docs.filter("doc_id >= 9000"), "doc_id")
            ]
        )
    assert remaining_ids == [[0, 0, 3, 4, 5, 6], [0, 4, 5, 6], [0, 5, 6], [0, 5]]
    assert rows(docs.filter("doc_id = 9005"), "text", "n_chars") == [
        (f"{other_text}|", len(other_text) + 1)
    ]

    pieces_df = (
        corpus_pipeline.pack_sequences(spark, docs, small_extracts)
        .filter("doc_id = 9000")
        .orderBy("start")
    )
    ids = np.frombuffer(b"".join(piece["ids"] for piece in records(pieces_df)), "<i4")
    assert (
        vocabulary.decode(pa.array([ids[:-1]])).to_pylist() == [base_text]
        and ids[-1] == 0
    )


def test_language_filter_keeps_clean_documents_under_heavy_skew(spark, medium_extracts):
    docs = read_table(spark, medium_extracts, "documents")
    hot_doc_df = (
        docs.filter("lang = 'es' AND n_chars > 1000 AND xxhash64(text) % 8 = 0")
        .orderBy("doc_id")
        .limit(1)
    )
    duplicates_df = hot_doc_df.withColumn("doc_id", lit(-1)).crossJoin(
        spark.range(docs.count() // 2).select()
    )
    baseline_ids, skewed_ids = (
        rows(
            corpus_pipeline.filter_known_languages(
                spark, input_df, medium_extracts
            ).filter("doc_id >= 0"),
            "doc_id",
        )
        for input_df in (docs, docs.union(duplicates_df))
    )
    assert len(skewed_ids) > 0.97 * docs.count() and skewed_ids == baseline_ids


def test_run_on_empty_input(spark, small_extracts, tmp_path):
    read_table(spark, small_extracts, "documents").limit(0).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
