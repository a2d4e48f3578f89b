"""Dry runs of daily loads, computed for all dates at once without loading any data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    posexplode,
    struct,
    to_date,
    try_element_at,
    when,
    zeroifnull,
)

from salesmart.catalog import TABLES
from salesmart.functions.dates import in_date_range
from salesmart.quality.validation import violates_any_rule
from salesmart.sources.extracts import VERSIONED_TABLES, ExtractSource
from salesmart.warehouse.calendar import days


def extract_sizes(
    source: ExtractSource, table_names: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Count the rows in each table's daily extract and the late-arriving rows that it misses."""

    def flag_on_time_rows(name: str) -> DataFrame:
        modified_day = to_date("modifieddate")
        if name in VERSIONED_TABLES:
            df = source.versions(name).filter(
                col("data_date").between(start_date, end_date)
            )
        else:
            df = (
                source.raw(name)
                .filter(in_date_range("modifieddate", start_date, end_date))
                .withColumn("data_date", modified_day)
            )
        is_on_time = modified_day == col("data_date")
        return df.select(
            lit(name).alias("table_name"), "data_date", is_on_time.alias("caught")
        )

    counts = (
        reduce(DataFrame.unionByName, map(flag_on_time_rows, table_names))
        .groupBy("table_name", "data_date")
        .agg(
            count_if("caught").alias("batch_rows"),
            count_if(~col("caught")).alias("missed_rows"),
        )
    )
    date_spine = days(source.spark, start_date, end_date, "data_date").withColumn(
        "table_name", explode(lit(list(table_names)))
    )
    return (
        date_spine.join(counts, ["table_name", "data_date"], "left")
        .fillna(0)
        .withColumn(
            "status", when(col("batch_rows") == 0, "skipped").otherwise("success")
        )
        .select("table_name", "data_date", "status", "batch_rows", "missed_rows")
    )


def validate_deliveries(
    source: ExtractSource, table_names: Sequence[str] = VERSIONED_TABLES
) -> DataFrame:
    """Validate each table's daily batches against its row rules. A failure blocks the later tables for that day."""

    def flag_invalid_rows(position: int, name: str) -> DataFrame:
        spec = TABLES[name]
        df = (
            source.raw(name)
            .select(
                "data_date", *spec.key, violates_any_rule(spec.row_rules).alias("bad")
            )
            .distinct()
        )
        return df.select("data_date", lit(position).alias("place"), "bad")

    counts = (
        reduce(
            DataFrame.unionByName,
            [
                flag_invalid_rows(position, name)
                for position, name in enumerate(table_names)
            ],
        )
        .groupBy("data_date", "place")
        .agg(
            struct(count("*").alias("rows"), count_if("bad").alias("bad")).alias(
                "counts"
            )
        )
    )
    batches = (
        counts.groupBy("data_date")
        .agg(
            map_from_entries(collect_list(struct("place", "counts"))).alias("by_place")
        )
        .select("*", posexplode(lit(list(table_names))).alias("place", "table_name"))
        .withColumn("counts", try_element_at("by_place", "place"))
        .withColumns(
            {
                "batch_rows": zeroifnull("counts.rows"),
                "bad_rows": zeroifnull("counts.bad"),
            }
        )
    )
    preceding_tables_window = (
        Window.partitionBy("data_date")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(F.sum("bad_rows").over(preceding_tables_window) > 0, "blocked")
        .when(col("batch_rows") == 0, "skipped")
        .when(col("bad_rows") > 0, "failed")
        .otherwise("success")
    )
    return batches.select(
        "table_name", "data_date", status.alias("status"), "batch_rows", "bad_rows"
    )
