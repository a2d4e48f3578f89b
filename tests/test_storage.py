"""Tests for the table store, data lake and scratch storage."""

import csv
import itertools
import random
import threading
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from salesmart.concurrency import run_concurrently
from salesmart.operators.upsert import upsert
from salesmart.scratch import materialize, temporary_scratch_dir, new_scratch_path
from salesmart.sources.receipts import ManifestLog, find_paths
from tests.awkward import TEXTS
from tests.support import sort_rows, rows, unreadable


def simulate_crash(*args):
    raise OSError("stopped for the test")


def test_replacing_table_from_itself_keeps_old_snapshot_readable(store, table):
    snapshot = store.replace("t", table("n int", (1,)))
    assert rows(store.replace("t", snapshot.withColumn("n", col("n") + 1))) == [(2,)]
    assert rows(snapshot) == [(1,)]


def test_failed_write_leaves_table_unchanged(store, spark):
    store.replace("t", spark.range(3))
    with pytest.raises(Exception, match="stopped for the test"):
        store.replace(
            "t",
            spark.range(100).filter(
                assert_true(col("id") < 99, "stopped for the test").isNull()
            ),
        )
    assert store.read("t").count() == 3
    assert store.replace("t", spark.range(5)).count() == 5


def test_append_is_idempotent_per_batch_id(store, table):
    for batch_id in ("b-1", "b-11", "b-1"):
        store.append("t", table("batch string", (batch_id,)), batch_id)
    assert rows(store.read("t")) == [("b-1",), ("b-11",)]


def test_batch_without_manifest_is_not_committed(store, table):
    pointer = Path(store.root, "t/_receipts/labels/stopped/1")
    pointer.parent.mkdir(parents=True)
    pointer.touch()
    assert not store.has_batch("t", "stopped")
    store.append("t", table("n int", (1,)), "other")
    assert not store.has_batch("t", "stopped")


def test_upsert_reads_only_affected_partitions(store, spark, table):
    initial_df = spark.range(0, 100, numPartitions=4).withColumn("v", lit("old"))
    store.replace_matching("t", initial_df.select("id"), initial_df)
    snapshot = store.read("t")
    batch = table("id bigint, v string", (3, "new"), (999, "new"))
    affected_files = set(store.read("t", near=batch).inputFiles())
    assert len(affected_files) == 2 and len(snapshot.inputFiles()) == 10
    with unreadable(set(snapshot.inputFiles()) - affected_files):
        store.revise(
            "t", batch.select("id"), lambda target: upsert(target, batch, ["id"])
        )
        assert store.size("t") == 101
    assert (
        set(snapshot.inputFiles()) - set(store.read("t").inputFiles()) == affected_files
    )
    assert rows(store.read("t")) == [
        (n, "new" if n in (3, 999) else "old") for n in (*range(100), 999)
    ]
    assert rows(snapshot) == rows(initial_df)


@pytest.mark.parametrize(
    ("kind", "key"),
    [
        ("bigint", lambda n: (n - 40) * 2**57),
        ("date", lambda n: date(2024, 1, 1) + timedelta(n)),
        ("string", str),
    ],
)
def test_partitions_split_without_data_loss_as_table_grows(store, table, kind, key):
    rng, expected = random.Random(0), {None: 0}
    store.replace("t", table(f"k {kind}, v int", (None, 0)))
    for step in (1, 2, 3, 0):
        batch = {key(n): step for n in rng.sample(range(80), 15 * step)}
        batch_df = table(f"k {kind}, v int", *batch.items())
        store.replace_matching("t", batch_df.select("k"), batch_df)
        expected |= batch
    assert rows(store.read("t")) == sort_rows(expected.items()) and store.size(
        "t"
    ) == len(expected)
    assert (
        max(
            row_count
            for _, row_count in rows(
                store.read("t").groupBy("_metadata.file_path").count()
            )
        )
        <= 20
    )


def test_resolves_tables_by_name(store, spark):
    store.replace("stored_numbers", spark.range(2))
    store.register_views()
    assert rows(spark.sql("SELECT * FROM stored_numbers")) == [(0,), (1,)]
    with pytest.raises(LookupError):
        store.read("other")
    with pytest.raises(ValueError, match="may hold only"):
        store.replace("../outside", spark.range(1))


def test_lake_round_trips_edge_case_strings(lake, table):
    combinations = [
        "".join(chars)
        for size in (2, 3)
        for chars in itertools.product('",a \\N\n\r#', repeat=size)
    ]
    texts = [None, *TEXTS, *combinations, "x" * 2_000_000]
    source_df = table(
        "a string, n int, b string, m int",
        *[(text, n, text, n) for n, text in enumerate(texts)],
    )
    lake.land("t", "full", source_df)
    landed_df = lake.read("t", "full", source_df.schema)
    assert rows(landed_df) == rows(source_df)
    assert rows(landed_df, "n", "m") == rows(source_df, "n", "m")


def test_lake_round_trips_temporal_and_numeric_types(lake, table):
    source_df = table(
        "at timestamp_ntz, day date, amount decimal(19,4), id bigint",
        (
            datetime(2024, 3, 10, 2, 30, 0, 1),
            date(1500, 1, 1),
            Decimal("-999999999999999.9999"),
            -(2**63),
        ),
        (datetime.max, date.max, Decimal("0.0001"), 0),
        (None, None, None, None),
    )
    lake.land("t", "full", source_df)
    assert rows(lake.read("t", "full", source_df.schema)) == rows(source_df)


def test_lake_writes_plain_csv_partitioned_by_table_and_batch(lake, table):
    lake.land("t", "2024-09-01", table("id int, note string", (1, 'say "hi", twice')))
    (path,) = Path(lake.root).glob("t/batch=2024-09-01/*/*.csv")
    assert list(csv.reader(path.read_text().splitlines())) == [
        ["id", "note"],
        ["1", 'say "hi", twice'],
    ]


def test_lake_keeps_first_committed_write_per_batch(lake, table):
    schema = table("n int").schema
    assert lake.land("t", "a", table("n int", (1,)))
    assert lake.land("t", "a", table("n int", (2,)))
    assert lake.land_many("t", table("n int, batch string", (3, "a"), (4, "b"))) == [
        "b"
    ]
    assert lake.land("t", "b", table("n int", (5,)))
    assert lake.land_many("t", table("n int, batch string", (6, "b"))) == []
    assert rows(lake.read_many("t", schema)) == [(1, "a"), (4, "b")]


def test_lake_skips_empty_batch(lake, table):
    assert not lake.land("t", "a", table("n int"))
    assert lake.batches("t") == []
    assert list(Path(lake.root).rglob("*.csv")) == []


def test_lake_ignores_uncommitted_batch(lake, table, monkeypatch):
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(ManifestLog, "add", simulate_crash)
        lake.land("t", "a", table("n int", (1,)))
    assert lake.batches("t") == []
    lake.land("t", "a", table("n int", (2,)))
    assert rows(lake.read("t", "a", table("n int").schema)) == [(2,)]


def test_lake_read_fails_on_header_schema_mismatch(lake, table):
    lake.land("t", "a", table("x int, y int", (1, 2)))
    with pytest.raises(Exception, match="header does not conform"):
        lake.read("t", "a", table("y int, x int").schema).collect()


def make_fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "rows").startswith("hdfs:///shared/rows-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "rows")


def test_local_mode_does_not_require_checkpoint_dir(spark):
    assert (
        materialize(
            spark.range(2), new_scratch_path(make_fake_session("local[2]", {}), "rows")
        ).count()
        == 2
    )


def test_temporary_scratch_dir_deletes_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(2))
    with temporary_scratch_dir(spark, "test") as scratch_dir:
        assert materialize(spark.range(3), scratch_dir).count() == 3
    assert find_paths(spark, scratch_dir, "*") == []
    assert unrelated_df.count() == 2


def test_task_waits_for_dependencies_and_is_skipped_on_upstream_failure(spark):
    completed, other_finished = [], threading.Event()

    def run_task(name):
        if name == "parent":
            assert other_finished.wait(30)
            simulate_crash()
        completed.append(name)
        other_finished.set()

    with pytest.raises(OSError, match="stopped"):
        run_concurrently(
            spark,
            ["parent", "child", "other"],
            run_task,
            after=lambda t: ["parent"] * (t == "child"),
        )
    assert completed == ["other"]
