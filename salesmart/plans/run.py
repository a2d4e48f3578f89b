"""Scheduler entry point: ingest, build and test the warehouse, and write reports."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from salesmart.clock import RunClock
from salesmart.ingest.loads import DEFAULT_OPTIONS, LoadOptions, load_day, load_full
from salesmart.ingest.staging import Staging
from salesmart.reports.sales import store_reports
from salesmart.sources.lake import Lake
from salesmart.sources.source import Source
from salesmart.sources.tables import MAX_PARTITION_ROWS, TableStore
from salesmart.warehouse.build import TEST_RESULTS, build_warehouse, open_versions
from salesmart.warehouse.calendar import (
    CALENDAR_TABLE,
    COVERAGE_TABLE,
    DEFAULT_CALENDAR,
    CalendarOptions,
)

RunMode = Literal["full", "daily"]


@dataclass(frozen=True)
class Folders:
    """The storage path of each layer (any Hadoop URI) and the maximum rows per partition of a staging table."""

    lake: str
    staging: str
    warehouse: str
    reports: str
    partition_rows: int = MAX_PARTITION_ROWS

    @classmethod
    def under(cls, root: str, partition_rows: int = MAX_PARTITION_ROWS) -> "Folders":
        layer_paths = [
            f"{root.rstrip('/')}/{layer}"
            for layer in ("lake", "staging", "warehouse", "reports")
        ]
        return cls(*layer_paths, partition_rows)


@dataclass(frozen=True)
class RunResult:
    """The outputs of a pipeline run. ``refreshed`` is false if a load failed and the warehouse was left unchanged.

    ``outside_calendar`` counts staged dates missing from a fixed calendar, by column and year. Facts omit those rows.
    """

    manifest: DataFrame
    refreshed: bool
    test_results: DataFrame
    outside_calendar: DataFrame
    reports: dict[str, DataFrame]


def ingest(
    spark: SparkSession,
    source: Source,
    mode: RunMode,
    clock: RunClock,
    folders: Folders,
    options: LoadOptions = DEFAULT_OPTIONS,
    batch: str | None = None,
) -> DataFrame:
    """Run a full or daily load into staging and return the manifest. This is the first stage of ``run``."""
    lake = Lake(spark, folders.lake)
    staging = Staging.at(spark, folders.staging, folders.partition_rows)
    if mode == "full":
        return load_full(source, lake, staging, clock, options)
    if mode == "daily":
        return load_day(source, lake, staging, clock, options, batch)
    raise ValueError(f"mode must be 'full' or 'daily', not {mode!r}")


def run(
    spark: SparkSession,
    source: Source,
    mode: RunMode,
    clock: RunClock,
    folders: Folders,
    options: LoadOptions = DEFAULT_OPTIONS,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
    all_product_versions: bool = True,
    batch: str | None = None,
) -> RunResult:
    """Run a full or daily load, rebuild and test the warehouse unless a table failed to load, and write reports.

    Retry an interrupted run with the same arguments: landing and loading are idempotent. Pass a new ``batch`` id to
    a daily run to re-extract a failed day.
    """
    warehouse = TableStore(spark, folders.warehouse)
    reports = TableStore(spark, folders.reports)
    if mode == "daily" and not warehouse.exists(CALENDAR_TABLE):
        raise LookupError(
            f"there is no warehouse in {folders.warehouse} yet; start with a full run"
        )

    manifest = ingest(spark, source, mode, clock, folders, options, batch)
    refreshed = manifest.filter("status = 'failed'").isEmpty()
    if refreshed:
        read_staging = Staging.at(spark, folders.staging).read
        build_warehouse(
            read_staging,
            warehouse,
            clock,
            mode == "full",
            calendar,
            all_product_versions,
        )

    read_table = (
        warehouse.read if all_product_versions else open_versions(warehouse.read)
    )
    uncovered_dates = (
        warehouse.read(COVERAGE_TABLE)
        .filter("uncovered_rows > 0 AND NOT extended")
        .drop("extended")
    )
    return RunResult(
        manifest,
        refreshed,
        warehouse.read(TEST_RESULTS),
        uncovered_dates,
        store_reports(read_table, reports),
    )
