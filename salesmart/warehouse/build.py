"""Build and refresh the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from salesmart.catalog import HEADERS, LINES
from salesmart.clock import RunClock
from salesmart.concurrency import run_concurrently
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.operators.changes import apply_changes, diff
from salesmart.operators.joins import semi_join
from salesmart.quality.suite import run_tests
from salesmart.quality.warehouse_tests import WAREHOUSE_TESTS
from salesmart.scratch import materialize, temporary_scratch_dir
from salesmart.sources.tables import TableReader, TableStore, create_small_dataframe
from salesmart.warehouse import dimensions
from salesmart.warehouse.calendar import (
    CALENDAR_TABLE,
    DEFAULT_CALENDAR,
    CalendarOptions,
    update_calendar,
)
from salesmart.warehouse.facts import LINE_KEY
from salesmart.warehouse.keys import PRODUCT
from salesmart.warehouse.models import MODELS, WAREHOUSE_TABLES

TEST_RESULTS = "test_results"


def build_warehouse(
    staged: TableReader,
    warehouse: TableStore,
    clock: RunClock,
    initial: bool = False,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
    all_product_versions: bool = True,
) -> DataFrame:
    """Build the 15 tables in dependency order, run the data quality tests, and return the stored test results.

    An ``initial`` run creates a new calendar. Every run updates the product history and overwrites the other tables.
    Each table write is atomic, so an interrupted run leaves all tables readable and is safe to retry. Test failures
    do not trigger a rollback. Disable ``all_product_versions`` to get one row per order line in the order fact.
    """
    spark = warehouse.spark
    lookups = warehouse.read if all_product_versions else open_versions(warehouse.read)

    def build_table(name: str) -> None:
        if name == CALENDAR_TABLE:
            update_calendar(staged, warehouse, calendar, initial)
        elif name == PRODUCT.table:
            history = warehouse.read(name) if warehouse.exists(name) else None
            warehouse.replace(
                name,
                dimensions.product(
                    staged(PRODUCT.source),
                    timestamp_ntz_literal(clock.local_time),
                    history,
                ),
            )
        else:
            warehouse.replace(name, MODELS[name].rows(staged, lookups, clock))

    run_concurrently(
        spark,
        WAREHOUSE_TABLES,
        build_table,
        after=lambda name: MODELS[name].reads if name in MODELS else (),
    )
    return warehouse.replace(TEST_RESULTS, run_tests(warehouse.read, WAREHOUSE_TESTS))


def open_versions(warehouse: TableReader) -> TableReader:
    """Return a warehouse reader that filters the product dimension to current versions."""
    return lambda name: (
        warehouse(name).filter(isnull("valid_to"))
        if name == PRODUCT.table
        else warehouse(name)
    )


def merge_changed_orders(
    staged: TableReader,
    lookups: TableReader,
    warehouse: TableStore,
    order_ids: DataFrame,
    clock: RunClock,
) -> DataFrame:
    """Incrementally update the order fact for the ``salesorderid`` values in ``order_ids`` and return the changes.

    Only those orders are rebuilt and compared. The result matches a full rebuild as long as the dimensions have the
    same members as before and ``lookups`` has one version of each product.
    """
    with temporary_scratch_dir(warehouse.spark, "orders") as scratch_dir:
        order_ids = materialize(order_ids.distinct(), scratch_dir)
        changed_inputs = {
            name: semi_join(staged(name), order_ids, skewed=True)
            for name in (HEADERS.name, LINES.name)
        }
        rebuilt_df = MODELS["fact_order"].rows(
            changed_inputs.__getitem__, lookups, clock
        )
        affected_keys = order_ids.toDF("nk_sales_order")
        existing_df = semi_join(
            warehouse.read("fact_order", near=affected_keys), affected_keys, skewed=True
        )
        changes = materialize(
            diff(existing_df, rebuilt_df, LINE_KEY, ignore=("created_at", "updated_at"))
        )
    warehouse.revise(
        "fact_order",
        changes.select(*LINE_KEY),
        lambda fact: apply_changes(fact, changes, LINE_KEY),
    )
    return changes


def profile_tables(warehouse: TableReader) -> DataFrame:
    """Return the row count, distinct key count and key range of each warehouse table."""
    key_counts = (
        _select_table_keys(warehouse)
        .groupBy("table_name", "key")
        .agg(count("*").alias("rows"))
    )
    stats = key_counts.groupBy("table_name").agg(
        F.sum("rows").alias("row_count"),
        count("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )
    return _fill_empty_table_stats(stats)


def compare_tables(before: TableReader, after: TableReader) -> DataFrame:
    """Compare each table's row count and keys between two warehouse snapshots."""
    all_keys = (
        _select_table_keys(before)
        .withColumn("is_new", lit(False))
        .unionByName(_select_table_keys(after).withColumn("is_new", lit(True)))
    )
    key_counts = all_keys.groupBy("table_name", "key").agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    stats = key_counts.groupBy("table_name").agg(
        F.sum("old").alias("rows_before"),
        F.sum("new").alias("rows_after"),
        count_if(col("new") > 0).alias("distinct_keys"),
        count_if(col("old") == 0).alias("new_keys"),
        count_if(col("new") == 0).alias("lost_keys"),
    )
    return _fill_empty_table_stats(stats)


def _select_table_keys(warehouse: TableReader) -> DataFrame:
    """Union the first column of every table, cast to string and tagged with the table name."""
    tables = {name: warehouse(name) for name in WAREHOUSE_TABLES}
    key_dfs = [
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).cast("string").alias("key"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, key_dfs)


def _fill_empty_table_stats(stats: DataFrame) -> DataFrame:
    """Add a row with zero counts for each empty table."""
    rows = [{"table_name": name} for name in WAREHOUSE_TABLES]
    table_names = create_small_dataframe(stats.sparkSession, rows, "table_name string")
    return table_names.join(stats, "table_name", "left").fillna(0)
