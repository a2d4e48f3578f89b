"""Data quality jobs over a directory of extracts. Checks and audits return no rows for a clean source."""

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, lit, when

from salesmart.catalog import (
    CART,
    TABLES,
    TYPED_TABLES,
    CodeList,
    DateOrder,
    DateWindow,
    MaxLength,
    Range,
    Required,
    RowRule,
    Uuid,
    Xml,
)
from salesmart.clock import YEAR_END_RUN, RunClock
from salesmart.ingest.records import conform
from salesmart.quality import audits
from salesmart.quality.findings import (
    find_key_conflicts,
    find_orphans,
    find_rule_violations,
)
from salesmart.quality.suite import run_tests
from salesmart.quality.warehouse_tests import WAREHOUSE_TESTS
from salesmart.scratch import materialize, temporary_scratch_dir, new_scratch_path
from salesmart.sources.extracts import (
    ASSIGNMENT_TABLES,
    VERSIONED_TABLES,
    ExtractSource,
    row_key,
)
from salesmart.sources.tables import TableStore
from salesmart.warehouse.build import TEST_RESULTS
from salesmart.warehouse.dimensions import product_from_deliveries
from salesmart.warehouse.models import StagingView


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find nulls in columns that staging requires."""
    return find_rule_violations(ExtractSource(spark, source_dir), (Required,))


def check_numeric_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find numeric values outside their allowed range."""

    def detail_columns(rule: RowRule) -> list[Column]:
        return [col(rule.column).cast("decimal(19,4)").alias("bad_value")]

    return find_rule_violations(
        ExtractSource(spark, source_dir), (Range,), detail_columns
    )


def check_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find codes that are not in their list of allowed values."""

    def detail_columns(rule: RowRule) -> list[Column]:
        return [col(rule.column).alias("bad_value")]

    findings = find_rule_violations(
        ExtractSource(spark, source_dir), (CodeList,), detail_columns
    )
    return findings.select(
        "table_name",
        "column_name",
        col("row_key").cast("long").alias("row_id"),
        "bad_value",
    )


def check_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find end, due and ship dates that precede their start date."""

    def detail_columns(rule: DateOrder) -> list[Column]:
        return [
            col(rule.start).alias("start_value"),
            col(rule.column).alias("end_value"),
        ]

    return find_rule_violations(
        ExtractSource(spark, source_dir), (DateOrder,), detail_columns
    )


def check_employee_dates(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Find birth and hire dates that are implausible as of the run date."""

    def detail_columns(rule: DateWindow) -> list[Column]:
        problem = when(rule.too_early(), "too_early").otherwise("too_late")
        return [col(rule.column).alias("bad_value"), problem.alias("problem")]

    findings = find_rule_violations(
        ExtractSource(spark, source_dir), (DateWindow,), detail_columns, clock.run_date
    )
    return findings.select(
        col("row_key").cast("long").alias("businessentityid"),
        "column_name",
        "bad_value",
        "problem",
    )


def check_text_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find strings that exceed their maximum length, and malformed UUIDs and XML documents."""

    def detail_columns(rule: RowRule) -> list[Column]:
        return [
            lit(rule.kind).alias("problem"),
            length(rule.column).alias("value_length"),
        ]

    return find_rule_violations(
        ExtractSource(spark, source_dir), (MaxLength, Uuid, Xml), detail_columns
    )


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys that are duplicated or contain a null across all raw rows of the versioned and link tables."""
    source = ExtractSource(spark, source_dir)
    table_names = (*VERSIONED_TABLES, "salesorderheadersalesreason", *ASSIGNMENT_TABLES)
    return reduce(
        DataFrame.unionByName,
        [find_key_conflicts(source.raw(name), TABLES[name]) for name in table_names],
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find current rows and valid cart records that reference a missing parent row."""
    source = ExtractSource(spark, source_dir)
    orphan_dfs = [
        find_orphans(source.current(name), TABLES[name], source.raw, row_key(name))
        for name in TYPED_TABLES
        if TABLES[name].foreign_keys
    ]
    valid_carts = conform(source.cart_records(), CART).filter(isnull("fault"))
    orphan_dfs.append(
        find_orphans(valid_carts, CART, source.raw, col("record_id").cast("string"))
    )
    return reduce(DataFrame.unionByName, orphan_dfs)


def incremental_drift_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys for which daily incremental loads alone would leave staging different from a full load."""
    source = ExtractSource(spark, source_dir)
    drift_dfs = [
        audits.find_daily_load_drift(source.raw(name), TABLES[name])
        for name in VERSIONED_TABLES
    ]
    return reduce(DataFrame.unionByName, drift_dfs)


def order_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose amounts do not reconcile, or whose header or lines are missing."""
    source = ExtractSource(spark, source_dir)
    return audits.find_unbalanced_orders(
        source.current("salesorderheader"), source.current("salesorderdetail")
    )


def territory_history_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find overlaps and gaps in each salesperson's territory assignments."""
    return audits.find_assignment_conflicts(
        ExtractSource(spark, source_dir).current("salesterritoryhistory")
    )


def warehouse_quality_suite(
    spark: SparkSession, source_dir: str, clock: RunClock = YEAR_END_RUN
) -> DataFrame:
    """Run the warehouse tests on the current rows and full product history, then store and return the results."""
    source = ExtractSource(spark, source_dir)
    view = StagingView(
        spark,
        source.current,
        clock,
        product_from_deliveries(source.versions("product")),
    )
    result_store = TableStore(spark, new_scratch_path(spark, "quality"))
    with temporary_scratch_dir(spark, "fact") as scratch_dir:
        tested_columns = sorted(
            {test.column for test in WAREHOUSE_TESTS if test.table == "fact_order"}
        )
        fact = materialize(view.table("fact_order").select(tested_columns), scratch_dir)
        read_table = cache(
            lambda name: fact if name == "fact_order" else view.table(name)
        )
        return result_store.replace(
            TEST_RESULTS, run_tests(read_table, WAREHOUSE_TESTS)
        )
