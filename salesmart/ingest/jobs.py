"""Ingestion jobs that read a directory of extracts. Each job runs against a new lake and staging area."""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, to_date, when

from salesmart.catalog import CART, HEADERS, LINES, TABLES, TYPED_TABLES
from salesmart.clock import (
    CUTOVER_DAY,
    CUTOVER_RUN,
    FIRST_DAILY_RUN,
    ONE_DAY,
    YEAR_END_RUN,
    RunClock,
)
from salesmart.concurrency import run_concurrently
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.functions.keys import format_key
from salesmart.functions.money import TOTAL_TYPE
from salesmart.ingest import carts, currency, loads, schedule
from salesmart.ingest.manifest import full_batch_id
from salesmart.ingest.records import conform
from salesmart.ingest.retries import retry_outcomes
from salesmart.ingest.sequences import append_with_ids
from salesmart.ingest.staging import Staging
from salesmart.operators.joins import lookup, semi_join
from salesmart.operators.upsert import upsert_unless_stale
from salesmart.scratch import materialize, temporary_scratch_dir, new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.lake import Lake

CANCELLED_STATUS = 6
FIRST_DAY = FIRST_DAILY_RUN.data_date
RUNS_AROUND_MIDNIGHT = (
    RunClock(datetime(2024, 9, 1, 16, 59, 59, tzinfo=UTC)),
    FIRST_DAILY_RUN,
)
WITHOUT_CARTS = loads.LoadOptions(carts=False)


def staging_full_load(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Run a full load into an empty staging area and return staged and quarantined row counts per table."""
    manifest = loads.load_full(
        ExtractSource(spark, source_dir),
        create_lake(spark),
        create_staging(spark),
        clock,
        WITHOUT_CARTS,
    )
    return manifest.filter(col("table_name").isin(*TABLES)).select(
        "table_name",
        "status",
        col("batch_rows").alias("rows_extracted"),
        col("bad_rows").alias("rows_quarantined"),
        (col("inserted") + col("updated")).alias("rows_staged"),
    )


def staging_quarantine_summary(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Run a full load and count quarantined rows by table and rule, including cascading rejections."""
    staging = create_staging(spark)
    loads.load_full(
        ExtractSource(spark, source_dir),
        create_lake(spark),
        staging,
        clock,
        WITHOUT_CARTS,
    )
    return staging.refusals()


def quarantine_retry(
    spark: SparkSession,
    source_dir: str,
    initial_clock: RunClock = CUTOVER_RUN,
    clock: RunClock = YEAR_END_RUN,
) -> DataFrame:
    """Retry an initial load's quarantined rows along with all later changes, and return each retry outcome."""
    lake = create_lake(spark)
    staging = create_staging(spark)
    loads.load_full(
        ExtractSource(spark, source_dir, TYPED_TABLES, as_of=initial_clock.data_date),
        lake,
        staging,
        initial_clock,
    )
    changes = ExtractSource(
        spark, source_dir, TYPED_TABLES, changed_after=initial_clock.data_date
    )
    loads.load_full(changes, lake, staging, clock, loads.LoadOptions(retry=True))
    return retry_outcomes(staging)


def staging_daily_load(
    spark: SparkSession, source_dir: str, clock: RunClock = FIRST_DAILY_RUN
) -> DataFrame:
    """Apply one day's changes to the previous day's snapshot and return the load outcome per table."""
    source = ExtractSource(spark, source_dir)
    staging = create_staging(spark)
    seed_staging(source, staging, TYPED_TABLES, clock.data_date - ONE_DAY)
    manifest = loads.load_day(source, create_lake(spark), staging, clock, WITHOUT_CARTS)
    manifest = manifest.withColumnRenamed("table_rows", "rows_staged")
    return manifest.select(
        "table_name",
        "data_date",
        "status",
        "batch_rows",
        "inserted",
        "updated",
        "rows_staged",
    )


def staging_backfill_resume(
    spark: SparkSession,
    source_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = date(2024, 9, 7),
    pause_after: int = 7,
) -> DataFrame:
    """Backfill orders in two runs, the second resuming from saved progress, and return the manifest."""
    source = ExtractSource(spark, source_dir)
    table_names = (HEADERS.name, LINES.name)
    lake_root = new_scratch_path(spark, "lake")
    staging_root = new_scratch_path(spark, "staging")
    seed_staging(
        source, Staging.at(spark, staging_root), table_names, start_date - ONE_DAY
    )
    for max_batches in (pause_after, None):
        lake = Lake(spark, lake_root)
        staging = Staging.at(spark, staging_root)
        manifest = loads.backfill(
            source, lake, staging, table_names, start_date, end_date, max_batches
        )
    manifest = manifest.withColumnRenamed("table_rows", "rows_staged")
    return manifest.select(
        "table_name", "data_date", "status", "inserted", "updated", "rows_staged"
    )


def missed_days_repair(
    spark: SparkSession,
    source_dir: str,
    first_missed: date = FIRST_DAY,
    last_missed: date = date(2024, 9, 3),
    last_loaded: date = date(2024, 9, 7),
) -> DataFrame:
    """Backfill missed days of orders after loading later days, and report each key as inserted, updated or kept."""
    source = ExtractSource(spark, source_dir)
    table_names = (HEADERS.name, LINES.name)
    lake = create_lake(spark)
    staging = create_staging(spark)
    seed_staging(source, staging, table_names, first_missed - ONE_DAY)
    loads.backfill(
        source,
        lake,
        staging,
        table_names,
        last_missed + ONE_DAY,
        last_loaded,
        late_rows=False,
    )
    before_backfill = {name: staging.read(name) for name in table_names}
    loads.backfill(source, lake, staging, table_names, first_missed, last_missed)

    def get_key_outcomes(name: str) -> DataFrame:
        key = TABLES[name].key
        backfill_keys = (
            source.raw(name)
            .filter(col("data_date").between(first_missed, last_missed))
            .select(*key)
        )
        existing_keys = before_backfill[name].select(*key, lit(True).alias("known"))
        outcome = when(isnull("known"), "inserted").when(
            col("data_date") > last_missed, "kept"
        )
        return lookup(
            semi_join(staging.read_dated(name, near=backfill_keys), backfill_keys),
            existing_keys,
            key,
            "left",
        ).select(
            lit(name).alias("table_name"),
            format_key(*key).alias("row_key"),
            outcome.otherwise("updated").alias("outcome"),
            "data_date",
            "modifieddate",
        )

    return reduce(DataFrame.union, map(get_key_outcomes, table_names))


def currency_feed_load(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Load the fetched currency feed responses into the staged currency table."""
    responses = ExtractSource(spark, source_dir).feed_responses()
    return currency.load_responses(
        responses, create_lake(spark), create_staging(spark), clock
    ).drop("created_at")


def extract_modified_day(
    spark: SparkSession,
    source_dir: str,
    runs: Sequence[RunClock] = RUNS_AROUND_MIDNIGHT,
    table: str = LINES.name,
) -> DataFrame:
    """Land the rows modified on each run's business date and read them back from the lake."""
    source = ExtractSource(spark, source_dir)
    lake = create_lake(spark)
    for clock in runs:
        lake.land(
            table,
            clock.data_date.isoformat(),
            source.modified_on(table, clock.data_date),
        )
    landed_df = lake.read_many(table, TABLES[table].schema)
    return landed_df.select(
        col("batch").cast("date").alias("business_date"), *TABLES[table].columns
    )


def lake_csv_round_trip(
    spark: SparkSession, source_dir: str, table: str = "person"
) -> DataFrame:
    """Land a full table as CSV and read it back. The round trip must be lossless, even with special characters."""
    lake = create_lake(spark)
    batch_id = full_batch_id(YEAR_END_RUN)
    lake.land(table, batch_id, ExtractSource(spark, source_dir).current(table))
    return lake.read(table, batch_id, TABLES[table].schema)


def lake_write_once(
    spark: SparkSession, source_dir: str, first_attempt_date: date = CUTOVER_DAY
) -> DataFrame:
    """Land order headers by modified date twice: as of ``first_attempt_date``, then with all available data.

    Batches from the first attempt are never overwritten, so ``rows_offered`` minus ``rows_landed`` is the number of
    late-arriving rows missing from the lake.
    """
    lake = create_lake(spark)
    source_df = ExtractSource(spark, source_dir).versions(HEADERS.name)
    source_df = source_df.withColumn("batch", to_date("modifieddate").cast("string"))
    for attempt, df in enumerate(
        (source_df.filter(col("data_date") <= first_attempt_date), source_df), start=1
    ):
        lake.land_many(HEADERS.name, df.withColumn("landed_by", lit(attempt)))
    landed_totals = (
        lake.read_many(
            HEADERS.name,
            HEADERS.schema.add("data_date", "date").add("landed_by", "integer"),
        )
        .groupBy("batch", "landed_by")
        .agg(
            count("*").alias("rows_landed"),
            F.sum("totaldue").cast(TOTAL_TYPE).alias("total_due"),
        )
    )
    comparison_df = landed_totals.join(
        source_df.groupBy("batch").agg(count("*").alias("rows_offered")), "batch"
    )
    return comparison_df.withColumn(
        "batch", col("batch").cast("date")
    ).withColumnRenamed("batch", "batch_date")


def ingest_manifest(
    spark: SparkSession,
    source_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = YEAR_END_RUN.data_date,
) -> DataFrame:
    """Log and return the counts of extracted rows and missed late-arriving rows per table and scheduled day."""
    sizes = schedule.extract_sizes(
        ExtractSource(spark, source_dir), TYPED_TABLES, start_date, end_date
    )
    return create_staging(spark).logs.replace("extract_sizes", sizes)


def daily_batch_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validation status of each daily batch of products, order headers and order lines."""
    return schedule.validate_deliveries(ExtractSource(spark, source_dir))


def lake_conform_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cart record with its typed fields or its first validation error."""
    conformed_df = conform(ExtractSource(spark, source_dir).cart_records(), CART)
    return conformed_df.select("record_id", "fault", *CART.columns)


def lake_to_staging_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the valid records from the cart files and quarantine the invalid ones."""
    return carts.load_records(
        ExtractSource(spark, source_dir).cart_records(), create_staging(spark)
    )


def validated_batch_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage each cart file as an all-or-nothing batch and return the outcome per file."""
    return carts.load_valid_files(
        ExtractSource(spark, source_dir).cart_records(), create_staging(spark)
    )


def upsert_order_headers(
    spark: SparkSession,
    source_dir: str,
    initial_clock: RunClock = CUTOVER_RUN,
    clock: RunClock = YEAR_END_RUN,
) -> DataFrame:
    """Seed the order headers as of the initial run, upsert all later deliveries, and return the table."""
    source = ExtractSource(spark, source_dir)
    staging = create_staging(spark)
    seed_staging(source, staging, [HEADERS.name], initial_clock.data_date)
    with temporary_scratch_dir(spark, "batch") as scratch:
        batch_df = materialize(
            source.delivered_after(HEADERS.name, initial_clock.data_date), scratch
        )
        staging.upsert(
            HEADERS.name,
            batch_df,
            timestamp_ntz_literal(clock.local_time),
            as_of=clock.data_date,
        )
    return staging.read(HEADERS.name)


def upsert_order_lines_newest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert all order line deliveries without letting a redelivered stale version overwrite a newer one."""
    deliveries = ExtractSource(spark, source_dir).raw(LINES.name)
    latest_df = upsert_unless_stale(
        None, deliveries, LINES.key, version="modifieddate", arrival="data_date"
    )
    return create_staging(spark).tables.replace(LINES.name, latest_df)


def assign_sequence_ids(
    spark: SparkSession, source_dir: str, first_batch_end_date: date = CUTOVER_DAY
) -> DataFrame:
    """Assign sequential IDs to the current order lines in two batches that share one counter."""
    batch_number = when(col("data_date") <= first_batch_end_date, 1).otherwise(2)
    lines = ExtractSource(spark, source_dir).current(
        LINES.name, batch_number=batch_number
    )
    store = create_staging(spark).tables
    with temporary_scratch_dir(spark, "lines") as scratch:
        lines = materialize(lines.select(*LINES.key, "batch_number"), scratch)
        for number in (1, 2):
            batch_df = lines.filter(col("batch_number") == number)
            numbered_df = append_with_ids(
                store,
                "numbered_lines",
                batch_df,
                LINES.key,
                "sequence_id",
                f"batch-{number}",
            )
    return numbered_df


def cascade_delete_orders(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Stage the orders, delete cancelled ones with their lines and sales reasons, and return the deleted keys."""
    source = ExtractSource(spark, source_dir)
    staging = create_staging(spark)
    table_names = (HEADERS.name, LINES.name, "salesorderheadersalesreason")
    run_concurrently(
        spark,
        table_names,
        lambda name: staging.seed(
            name, source.current(name), timestamp_ntz_literal(clock.local_time)
        ),
    )
    deleted_dfs = [
        keys.select(
            lit(name).alias("table_name"),
            format_key(*keys.columns).alias("row_key"),
            "salesorderid",
        )
        for name, keys in staging.delete(
            HEADERS.name, col("status") == CANCELLED_STATUS
        ).items()
    ]
    return reduce(DataFrame.unionByName, deleted_dfs)


def seed_staging(
    source: ExtractSource, staging: Staging, table_names: Sequence[str], day: date
) -> None:
    """Seed staging with the source snapshot as of the end of ``day``, without validation."""
    loaded_at = timestamp_ntz_literal(RunClock.closing(day).local_time)
    run_concurrently(
        source.spark,
        table_names,
        lambda name: staging.seed(name, source.state_on(name, day), loaded_at, day),
    )


def create_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def create_staging(spark: SparkSession) -> Staging:
    return Staging.at(spark, new_scratch_path(spark, "staging"))
