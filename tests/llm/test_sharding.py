from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import (
    col,
    create_map,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from salesmart.llm import frames, jobs
from salesmart.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import documents, edge_case_documents
from tests.support import rows


def assert_balanced_and_contiguous(assignments, num_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_fisher_yates_matches_in_place_shuffle(spark):
    count = col("id").cast("int")
    draws = transform(
        sequence(lit(0), count - 1), lambda step: pmod(xxhash64("id", step), step + 1)
    )
    for swap_indices, positions in (
        spark.range(1, 200, 3).select(draws, fisher_yates(count, col("id"))).collect()
    ):
        items = list(range(len(swap_indices)))
        for step, position in enumerate(swap_indices):
            items[step], items[position] = items[position], items[step]
        assert [items[position] for position in positions] == sorted(items)


def test_shuffle_preserves_edge_case_rows_and_is_independent_of_partitioning(spark):
    corpus_df = documents(spark, edge_case_documents()).withColumn(
        "tags", create_map(lit("id"), "doc_id")
    )
    shuffled = rows(shuffle_into_shards(corpus_df, 7, bucket_bytes=20_000).drop("tags"))
    assert [row[:-2] for row in shuffled] == rows(corpus_df.drop("tags"))
    assert_balanced_and_contiguous([row[-2:] for row in shuffled], 7)
    assert (
        rows(
            shuffle_into_shards(corpus_df.repartition(5), 7, bucket_bytes=20_000).drop(
                "tags"
            )
        )
        == shuffled
    )
    assert (
        rows(
            shuffle_into_shards(corpus_df, 7, seed=1, bucket_bytes=20_000).drop("tags")
        )
        != shuffled
    )


def test_adjacent_and_duplicate_rows_are_distributed_uniformly(spark, monkeypatch):
    monkeypatch.setattr(frames, "_COPIES_PER_TASK", 300)
    df = spark.range(6000).selectExpr("IF(id < 4000, id, -1) AS id", "'stale' AS shard")
    ids, shard, slot = np.array(
        rows(shuffle_into_shards(df, 10, bucket_bytes=30_000))
    ).T
    assert_balanced_and_contiguous(list(zip(shard, slot, strict=True)), 10)
    assert np.abs(np.bincount(shard[ids < 0]) - 200).max() < 50
    assert (
        np.abs(
            np.corrcoef([ids[ids >= 0], shard[ids >= 0], slot[ids >= 0]])[0, 1:]
        ).max()
        < 0.06
    )
    is_duplicate = ids[np.lexsort((slot, shard))] < 0
    assert abs(np.mean(is_duplicate[1:] & is_duplicate[:-1]) - 1 / 9) < 0.02


def test_files_are_sorted_by_slot_and_plan_has_no_python_udfs(spark, tmp_path):
    assert (
        "Python"
        not in shuffle_into_shards(spark.range(9), 3)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    written_df = write_shards(
        spark.range(500), str(tmp_path / "shards"), 3, bucket_bytes=5000
    )
    assert rows(written_df, "id") == [(n,) for n in range(500)]
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert np.all(np.diff(pq.ParquetFile(file).read()["slot"]) > 0)


def test_empty_input_and_more_shards_than_rows(spark, tmp_path):
    assert rows(write_shards(documents(spark, []), str(tmp_path / "none"), 4)) == []
    assert_balanced_and_contiguous(
        rows(shuffle_into_shards(spark.range(3), 40), "shard", "slot"), 40
    )


def test_job_lists_every_document(spark, small_extracts):
    actual = rows(
        jobs.shuffled_shards(spark, small_extracts), "doc_id", "size", "shard", "slot"
    )
    corpus = rows(jobs.read_table(spark, small_extracts, "documents"), "doc_id", "text")
    assert [row[:2] for row in actual] == [
        (doc_id, len(text.encode()) + 16) for doc_id, text in corpus
    ]
    assert_balanced_and_contiguous([row[2:] for row in actual], 40)
