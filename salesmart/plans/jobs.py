"""End-to-end jobs over a directory of extracts. Each job writes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from salesmart.catalog import CURRENCY, TABLES, TYPED_TABLES
from salesmart.clock import (
    CUTOVER_RUN,
    FIRST_DAILY_RUN,
    ONE_DAY,
    YEAR_END_RUN,
    RunClock,
)
from salesmart.ingest.jobs import WITHOUT_CARTS, seed_staging
from salesmart.ingest.loads import LoadOptions
from salesmart.ingest.staging import Staging
from salesmart.plans.run import Folders, ingest, run
from salesmart.scratch import new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.tables import TableStore
from salesmart.warehouse.calendar import standard_calendar
from salesmart.warehouse.jobs import run_initial_build


def run_full_pipeline(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Run the pipeline with an initial full load. Return the monthly report, which excludes quarantined rows."""
    source = ExtractSource(spark, source_dir)
    folders = Folders.under(new_scratch_path(spark, "run"))
    result = run(
        spark, source, "full", clock, folders, WITHOUT_CARTS, standard_calendar(spark)
    )
    return result.reports["monthly_sales_growth"]


def run_daily_pipeline(
    spark: SparkSession, source_dir: str, clock: RunClock = FIRST_DAILY_RUN
) -> DataFrame:
    """Seed the prior day's state and run the daily pipeline. Return the product report over all product versions."""
    source = ExtractSource(spark, source_dir)
    folders = Folders.under(new_scratch_path(spark, "run"))
    staging = Staging.at(spark, folders.staging)
    prev_clock = RunClock.closing(clock.data_date - ONE_DAY, clock.zone)
    seed_staging(source, staging, (*TYPED_TABLES, CURRENCY.name), prev_clock.data_date)
    run_initial_build(staging.read, TableStore(spark, folders.warehouse), prev_clock)
    return run(spark, source, "daily", clock, folders, WITHOUT_CARTS).reports[
        "top_products"
    ]


def staging_all_tables_run(
    spark: SparkSession, source_dir: str, clock: RunClock = CUTOVER_RUN
) -> DataFrame:
    """Run a full load and the next daily load of all 19 tables with format checks. Return each load's row counts."""
    source = ExtractSource(spark, source_dir, as_of=clock.data_date)
    folders = Folders.under(new_scratch_path(spark, "run"))
    options = LoadOptions(bad_rows="quarantine", formats=True)
    full_manifest, daily_manifest = (
        ingest(spark, source, mode, run_clock, folders, options).withColumn(
            "mode", lit(mode)
        )
        for mode, run_clock in (
            ("full", clock),
            ("daily", RunClock.closing(clock.run_date, clock.zone)),
        )
    )
    count_exprs = [
        "batch_rows AS rows_extracted",
        "bad_rows AS rows_quarantined",
        "table_rows AS rows_staged",
    ]
    table_loads = full_manifest.union(daily_manifest).filter(
        col("table_name").isin(*TABLES)
    )
    return table_loads.selectExpr("mode", "table_name", "status", *count_exprs)
