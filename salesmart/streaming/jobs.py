"""Entry points that replay a directory of extracts through each streaming job, restarting between deliveries."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.scratch import new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.streaming.base import StreamJob
from salesmart.streaming.loads import CartIngest, ProductHistory, StagedLines
from salesmart.streaming.monitors import ChangeCounts, MonthlySales, OrphanLineAlerts
from salesmart.warehouse.jobs import current_view


def stream_staging_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert order lines into staging and return them with their first-seen dates."""
    return _replay(StagedLines(spark, *_folders(spark)), source_dir)


def stream_lake_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest cart records and return daily counts of valid records and of quarantined records by error type."""
    job = CartIngest(spark, *_folders(spark))
    job.replay({"cart_records": ExtractSource(spark, source_dir).cart_records()})
    return job.result()


def stream_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 cost history of each product."""
    history = _replay(ProductHistory(spark, *_folders(spark)), source_dir)
    return history.select(
        "nk_product", "name", "standard_cost", "valid_from", "valid_to"
    )


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly line counts, units and revenue for the order fact."""
    return _replay(
        MonthlySales(spark, *_folders(spark), current_view(spark, source_dir).keys),
        source_dir,
    )


def stream_orphan_line_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines whose header was still missing three days after the line arrived."""
    job = OrphanLineAlerts(spark, *_folders(spark))
    _replay(job, source_dir)
    job.finish()
    return job.result()


def stream_daily_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return header change counts and arrival delays by modification date."""
    return _replay(ChangeCounts(spark, *_folders(spark)), source_dir)


def _folders(spark: SparkSession) -> tuple[str, str]:
    return new_scratch_path(spark, "inbox"), new_scratch_path(spark, "stream")


def _replay(job: StreamJob, source_dir: str) -> DataFrame:
    source = ExtractSource(job.spark, source_dir)
    job.replay({name: source.raw(name) for name in job.inputs})
    return job.result()
