"""Warehouse jobs that read a directory of extracts. Each writes its tables to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from salesmart.catalog import HEADERS, LINES
from salesmart.clock import CUTOVER_RUN, FIRST_DAILY_RUN, YEAR_END_RUN, RunClock
from salesmart.functions.dates import timestamp_ntz_literal
from salesmart.scratch import new_scratch_path
from salesmart.sources.extracts import ExtractSource
from salesmart.sources.tables import TableReader, TableStore
from salesmart.warehouse import dimensions, facts
from salesmart.warehouse.build import (
    build_warehouse,
    compare_tables,
    profile_tables,
    merge_changed_orders,
)
from salesmart.warehouse.calendar import (
    CALENDAR_TABLE,
    COVERAGE_TABLE,
    CalendarOptions,
    generate_covering_calendar,
    fact_rows_per_year,
    standard_calendar,
)
from salesmart.warehouse.models import WAREHOUSE_TABLES, StagingView


def warehouse_initial_build(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Build and validate the warehouse from the current rows, register SQL views, and profile each table."""
    warehouse = _new_warehouse(spark)
    run_initial_build(ExtractSource(spark, source_dir).current, warehouse, clock)
    warehouse.register_views()
    return profile_tables(warehouse.read)


def warehouse_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    initial_clock: RunClock = CUTOVER_RUN,
    clock: RunClock = FIRST_DAILY_RUN,
) -> DataFrame:
    """Build the warehouse as of ``initial_clock``, refresh it as of ``clock``, and report the changes."""
    source = ExtractSource(spark, source_dir)
    warehouse = _new_warehouse(spark)
    run_initial_build(
        lambda name: source.state_on(name, initial_clock.data_date),
        warehouse,
        initial_clock,
    )
    tables_before = {name: warehouse.read(name) for name in WAREHOUSE_TABLES}
    build_warehouse(
        lambda name: source.state_on(name, clock.data_date), warehouse, clock
    )
    return compare_tables(tables_before.__getitem__, warehouse.read)


def warehouse_calendar_extension(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Extend a fixed calendar to all staged dates, and report coverage gaps and before/after fact counts by year."""
    read_staging = ExtractSource(spark, source_dir).current
    warehouse = _new_warehouse(spark)
    run_initial_build(read_staging, warehouse, clock)
    before_df = fact_rows_per_year(warehouse.read, "fact_rows_before")
    build_warehouse(
        read_staging, warehouse, clock, calendar=CalendarOptions(extend=True)
    )
    after_df = fact_rows_per_year(warehouse.read, "fact_rows_after")
    join_keys = before_df.columns[:-1]
    return (
        warehouse.read(COVERAGE_TABLE)
        .drop("extended")
        .join(before_df, join_keys, "left")
        .join(after_df, join_keys, "left")
        .fillna(0)
    )


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date dimension covering every order, due and ship year, so no order is dropped as out of range."""
    headers_df = ExtractSource(spark, source_dir).raw(HEADERS.name)
    return _new_warehouse(spark).replace(
        CALENDAR_TABLE, generate_covering_calendar(headers_df, facts.HEADER_DATES)
    )


def dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the currency dimension from the currency feed, keyed by currency code."""
    return _build_one(spark, source_dir, "dim_currency")


def dim_currency_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the exchange rate dimension with the date and currency pair of each rate."""
    return _build_one(spark, source_dir, "dim_currency_rate")


def dim_sales_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales territory dimension with country and group attributes."""
    return _build_one(spark, source_dir, "dim_sales_territory")


def dim_sales_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales reason dimension with the type of each reason."""
    return _build_one(spark, source_dir, "dim_sales_reason")


def dim_ship_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the shipping method dimension with the charges for each method."""
    return _build_one(spark, source_dir, "dim_ship_method")


def dim_special_offer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the special offer dimension with the discount and terms of each offer."""
    return _build_one(spark, source_dir, "dim_special_offer")


def dim_sales_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the salesperson dimension with employment, name and territory attributes."""
    return _build_one(spark, source_dir, "dim_sales_person")


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the store dimension with the salesperson assigned to each reseller."""
    return _build_one(spark, source_dir, "dim_store")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the customer dimension with the person, store and territory of each account."""
    return _build_one(spark, source_dir, "dim_customer")


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the SCD Type 2 product cost history, as if a snapshot had run nightly."""
    history_df = dimensions.product_from_deliveries(
        ExtractSource(spark, source_dir).versions("product")
    )
    return _new_warehouse(spark).replace("dim_product", history_df)


def product_snapshot_merge(
    spark: SparkSession,
    source_dir: str,
    initial_clock: RunClock = CUTOVER_RUN,
    clock: RunClock = YEAR_END_RUN,
) -> DataFrame:
    """Initialise the product history at ``initial_clock``, then merge in non-discontinued products at ``clock``."""
    source = ExtractSource(spark, source_dir)
    warehouse = _new_warehouse(spark)
    initial_df = dimensions.product(
        source.state_on("product", initial_clock.data_date),
        timestamp_ntz_literal(initial_clock.local_time),
    )
    history_df = warehouse.replace("dim_product", initial_df)
    active_df = source.current("product").filter(isnull("discontinueddate"))
    merged_df = warehouse.replace(
        "dim_product",
        dimensions.product(
            active_df, timestamp_ntz_literal(clock.local_time), history_df
        ),
    )
    return merged_df.select(
        "nk_product", "name", "standard_cost", "list_price", "valid_from", "valid_to"
    )


def fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the order fact from lines that match every dimension lookup, using one version per product."""
    return _build_one(spark, source_dir, "fact_order")


def fact_order_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table linking orders to their sales reasons."""
    return _build_one(spark, source_dir, "fact_order_reason")


def fact_sales_quota_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table of sales quotas by salesperson and date."""
    return _build_one(spark, source_dir, "fact_sales_quota_history")


def fact_sales_territory_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table of salesperson territory assignments over time."""
    return _build_one(spark, source_dir, "fact_sales_territory_history")


def fact_order_all_versions(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Build the order fact against the full product history. Each line fans out to one row per product version."""
    source = ExtractSource(spark, source_dir)
    view = StagingView(
        spark,
        source.current,
        clock,
        dimensions.product_from_deliveries(source.versions("product")),
    )
    fact_df = _new_warehouse(spark).replace("fact_order", view.table("fact_order"))
    return fact_df.select(
        "sales_order_id",
        "product_id",
        "customer_id",
        "order_date",
        "order_qty",
        "total_due",
    )


def fact_order_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an order fact that retains lines with unmatched lookups and includes line-level amounts."""
    view = current_view(spark, source_dir)
    return _new_warehouse(spark).replace(
        "fact_order_complete", facts.complete_order(view.staged, view.keys)
    )


def fact_order_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the count and value of the lines that each lookup drops from the order fact."""
    view = current_view(spark, source_dir)
    return facts.dropped_lines(view.staged, view.keys)


def fact_order_incremental_merge(
    spark: SparkSession, source_dir: str, initial_clock: RunClock = CUTOVER_RUN
) -> DataFrame:
    """Load the order fact with orders as of ``initial_clock``, merge later changes, and return the changed lines."""
    source = ExtractSource(spark, source_dir)
    warehouse = _new_warehouse(spark)
    view = current_view(spark, source_dir)
    order_tables = (HEADERS.name, LINES.name)

    def read_initial_state(name: str) -> DataFrame:
        return (
            source.state_on(name, initial_clock.data_date)
            if name in order_tables
            else source.current(name)
        )

    warehouse.replace(
        "fact_order",
        StagingView(spark, read_initial_state, view.clock).table("fact_order"),
        key="nk_sales_order",
    )
    headers_df, lines_df = (
        source.raw(name).filter(col("data_date") > initial_clock.data_date)
        for name in order_tables
    )
    order_ids_df = headers_df.select("salesorderid").unionByName(
        lines_df.select("salesorderid")
    )
    changes_df = merge_changed_orders(
        view.staged, view.keys, warehouse, order_ids_df, view.clock
    )
    return changes_df.select(
        *facts.LINE_KEY, "change_type", "order_date", "order_qty", "total_due"
    )


def run_initial_build(
    read_staging: TableReader, warehouse: TableStore, clock: RunClock
) -> None:
    build_warehouse(
        read_staging,
        warehouse,
        clock,
        initial=True,
        calendar=standard_calendar(warehouse.spark),
    )


def current_view(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> StagingView:
    """Return an unmaterialised view of the warehouse over the current extract rows."""
    return StagingView(spark, ExtractSource(spark, source_dir).current, clock)


def _build_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _new_warehouse(spark).replace(
        name, current_view(spark, source_dir).table(name)
    )


def _new_warehouse(spark: SparkSession) -> TableStore:
    return TableStore(spark, new_scratch_path(spark, "warehouse"))
