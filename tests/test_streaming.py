"""Tests that streaming results are independent of micro-batch boundaries, restarts and replays."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, dayofmonth

from salesmart.sources.extracts import ExtractSource
from salesmart.sources.receipts import ManifestLog
from salesmart.sources.tables import TableStore
from salesmart.sql import load_query
from salesmart.streaming.loads import CartIngest, ProductHistory, StagedLines
from salesmart.streaming.monitors import ChangeCounts, MonthlySales, OrphanLineAlerts
from salesmart.warehouse.jobs import current_view
from tests.support import assert_matches_sql, rows, unreadable

# (job class, reference SQL query name, whether input must arrive in date order)
JOBS = [
    (StagedLines, "stream_staging_upsert", False),
    (CartIngest, "stream_lake_ingest", False),
    (MonthlySales, "stream_monthly_sales", False),
    (ChangeCounts, "stream_daily_change_counts", False),
    (ProductHistory, "dim_product_history", True),
    (OrphanLineAlerts, "stream_orphan_line_alerts", True),
]


@pytest.mark.parametrize(("kind", "expected", "needs_order"), JOBS)
def test_mid_batch_crash_and_replay_do_not_change_result(
    spark, awkward_extracts, tmp_path, monkeypatch, kind, expected, needs_order
):
    source = ExtractSource(spark, awkward_extracts)
    history = {
        name: source.cart_records() if kind is CartIngest else source.raw(name)
        for name in kind.inputs
    }
    history = {name: df.select(kind.inputs[name].names) for name, df in history.items()}
    is_early = col("data_date") <= date(2024, 8, 31)
    first_filter, second_filter = (
        (is_early, ~is_early) if needs_order else (~is_early, is_early)
    )

    def create_job():
        extra_args = (
            [current_view(spark, awkward_extracts).keys] if kind is MonthlySales else []
        )
        job = kind(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *extra_args)
        job.store = TableStore(spark, job.store.root, partition_rows=60)
        return job

    job = create_job()
    job.deliver({name: df.filter(first_filter) for name, df in history.items()})
    job.catch_up()
    job.deliver({name: df.filter(second_filter) for name, df in history.items()})
    original_add = ManifestLog.add

    def crash_after_commit(*args):
        original_add(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patched.setattr(ManifestLog, "add", crash_after_commit)
        job.catch_up()

    job = create_job()
    job.catch_up()
    job.apply(
        {name: df.filter(second_filter) for name, df in history.items()}, "stream-1"
    )
    if kind is OrphanLineAlerts:
        job.finish()
    assert_matches_sql(job.result(), awkward_extracts, load_query(expected))


def test_orphan_alert_fires_after_deadline_and_is_never_retracted(
    spark, shop, tmp_path
):
    for order_id, header_day in ((1, 4), (2, 5)):
        shop.add("salesorderdetail", date(2024, 9, 1), salesorderid=order_id)
        shop.add("salesorderheader", date(2024, 9, header_day), salesorderid=order_id)
    shop.add("salesorderdetail", date(2024, 9, 6), salesorderid=2)
    shop.add("salesorderdetail", date(2024, 9, 6), salesorderid=3)
    source = shop.extracts()
    job = OrphanLineAlerts(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))

    def process_and_get_alerts(*days):
        job.deliver(
            {
                name: source.raw(name).filter(dayofmonth("data_date").isin(*days))
                for name in job.inputs
            }
        )
        job.catch_up()
        return rows(job.result(), "salesorderid", "line_date")

    assert process_and_get_alerts(1, 4) == []
    assert (
        process_and_get_alerts(5)
        == process_and_get_alerts(6)
        == [(2, date(2024, 9, 1))]
    )
    job.finish()
    assert rows(job.result(), "salesorderid") == [(2,), (3,)]


@pytest.mark.parametrize(
    "kind", [StagedLines, MonthlySales, ChangeCounts, OrphanLineAlerts]
)
def test_single_order_batch_reads_only_affected_partitions(spark, shop, tmp_path, kind):
    last_day = date(2024, 9, 1)
    for order_id in range(1, 41):
        shop.order(order_id, last_day - timedelta(41 - order_id), totaldue=1)
    shop.order(40, last_day, orderdate=datetime(2024, 2, 1), totaldue=None)
    source = shop.extracts()
    extra_args = (
        [current_view(spark, source.folder).keys] if kind is MonthlySales else []
    )
    job = kind(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), *extra_args)
    job.store = TableStore(spark, job.store.root, partition_rows=20)

    def apply_batch(predicate, batch_id):
        job.apply(
            {
                t: source.raw(t).filter(predicate).select(schema.names)
                for t, schema in job.inputs.items()
            },
            batch_id,
        )

    apply_batch(col("data_date") < last_day, "history")
    oldest_files = [
        f
        for name in job.store.names()
        for f in job.store.read(name).inputFiles()
        if "keys_from=-" in f
    ]
    with unreadable(oldest_files):
        apply_batch(col("data_date") == last_day, "one-order")
    if kind is MonthlySales:
        assert rows(job.result()) == [(2024, 1, 39, 39, 39), (2024, 2, 1, 1, None)]
