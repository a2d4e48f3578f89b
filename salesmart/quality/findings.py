"""Report rule violations in the extracts so that the source system owners can fix them."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType

from salesmart.catalog import TABLES, TYPED_TABLES, RowRule, TableSpec
from salesmart.functions.dates import format_timestamp_micros
from salesmart.functions.keys import format_key
from salesmart.operators.joins import lookup
from salesmart.sources.extracts import ExtractSource, row_key
from salesmart.sources.tables import TableReader


def find_rule_violations(
    source: ExtractSource,
    rule_types: tuple[type[RowRule], ...],
    detail_columns: Callable[[RowRule], list[Column]] = lambda rule: [],
    run_date: date | None = None,
) -> DataFrame:
    """Return one row per current row and violated rule of the given types.

    The output has ``table_name``, ``column_name``, ``row_key`` and the rule's ``detail_columns``. Rules are evaluated
    before the current version is selected, so only keys and the rare findings are shuffled.
    """
    table_findings = []
    for name in TYPED_TABLES:
        spec = TABLES[name]
        conditions = {
            r: r.broken(run_date)
            for r in spec.row_rules + spec.format_rules
            if isinstance(r, rule_types)
        }
        if conditions:
            details = [
                struct(lit(rule.column).alias("column_name"), *detail_columns(rule))
                for rule in conditions
            ]
            current_df = source.current(
                name, findings=_build_findings_array(list(conditions.values()), details)
            )
            table_findings.append(_explode_findings(current_df, name, row_key(name)))
    findings = reduce(DataFrame.unionByName, table_findings)
    return findings.select(
        "table_name", "column_name", "row_key", *findings.columns[3:]
    )


def find_orphans(
    df: DataFrame, spec: TableSpec, read_parent: TableReader, row_id: Column
) -> DataFrame:
    """Return one row per input row and orphaned foreign key, in a single pass. ``row_id`` identifies the row."""
    conditions, details = [], []
    for fk in spec.foreign_keys:
        parent_key = TABLES[fk.parent].key
        match_flag = f"_found_{len(conditions)}"
        parent_keys_df = (
            read_parent(fk.parent)
            .selectExpr(*parent_key, f"true AS {match_flag}")
            .distinct()
        )
        join_keys = dict(zip(fk.columns, parent_key, strict=True))
        df = lookup(
            df, parent_keys_df, join_keys, "left", skewed=True, spread_nulls_by=spec.key
        )
        conditions.append(least(isnull(match_flag), *map(isnotnull, fk.columns)))
        details.append(
            struct(
                lit(fk.parent).alias("parent_table"),
                format_key(*fk.columns).alias("missing_key"),
            )
        )
    orphans = _explode_findings(
        df.withColumn("findings", _build_findings_array(conditions, details)),
        spec.name,
        row_id,
    )
    return orphans.select("table_name", "parent_table", "row_key", "missing_key")


def find_key_conflicts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return primary keys that are duplicated or contain a null.

    A single variant means exact duplicates; multiple variants mean row versions or a real conflict.
    """
    variants = df.groupBy(*spec.columns).agg(count("*").alias("copies"))
    key_counts = variants.groupBy(*spec.key).agg(
        F.sum("copies").alias("row_count"), count("*").alias("variants")
    )
    key_parts = [
        (
            format_timestamp_micros(name)
            if spec.schema[name].dataType == TimestampNTZType()
            else col(name).cast("string")
        )
        for name in spec.key
    ]
    return key_counts.select(
        lit(spec.name).alias("table_name"),
        array_join(array(*key_parts), "|", "").alias("key_value"),
        "row_count",
        "variants",
        greatest(lit(False), *map(isnull, spec.key)).alias("has_null"),
    ).filter("row_count > 1 OR has_null")


def _build_findings_array(conditions: list[Column], details: list[Column]) -> Column:
    """Build an array with the details of each true condition and null for the others.

    In the common case where no condition is true, the array is never built and the result is null.
    """
    findings = [
        when(condition, detail)
        for condition, detail in zip(conditions, details, strict=True)
    ]
    return when(greatest(lit(False), *conditions), array(*findings))


def _explode_findings(df: DataFrame, table_name: str, row_id: Column) -> DataFrame:
    findings = df.select(
        row_id.alias("row_key"), explode_outer("findings").alias("finding")
    )
    return findings.filter(isnotnull("finding")).select(
        lit(table_name).alias("table_name"), "row_key", "finding.*"
    )
