from pyspark.sql.functions import col

from salesmart.llm import frames
from tests.support import rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates, rejected = map(
        rows,
        frames.split_by_bloom_filter(
            spark.range(20_000), spark.range(0, 20_000, 20), ["id"]
        ),
    )
    assert sorted(candidates + rejected) == [(n,) for n in range(20_000)]
    assert all(n % 20 for (n,) in rejected) and len(candidates) < 3000


def test_bloom_filter_passes_all_rows_when_keys_exceed_capacity(spark, monkeypatch):
    monkeypatch.setattr(frames, "_SIEVE_WORDS", 1)
    assert [
        df.count()
        for df in frames.split_by_bloom_filter(
            spark.range(500), spark.range(100), ["id"]
        )
    ] == [500, 0]


def test_stored_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert rows(
        frames.stored(spark.range(4).groupBy((col("id") % 2).alias("odd")).count())
    ) == [(0, 2), (1, 2)]
    assert spark.conf.getAll == original_conf
