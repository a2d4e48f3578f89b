"""Load the daily cart files into staging.

Record and file validation does not depend on staged data, so any number of days can be loaded in a single pass with
the same result as loading them sequentially.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from salesmart.catalog import CART
from salesmart.functions.dates import next_midnight
from salesmart.ingest.records import conform
from salesmart.ingest.staging import Staging
from salesmart.operators.joins import lookup, semi_join, anti_join
from salesmart.operators.upsert import UpsertCounts
from salesmart.quality.validation import ParentKeys
from salesmart.scratch import materialize, temporary_scratch_dir

BAD_RECORDS_TABLE = "shoppingcartitem_records"
BAD_RECORD_COLUMNS = ("record_id", "data_date", "header_line", "record_text", "fault")

_DUPLICATE_KEY_RULE = "repeated_key"


def load_records(records_df: DataFrame, staging: Staging) -> DataFrame:
    """Stage the valid records from complete files, quarantine the invalid ones, and return the staged table."""
    with temporary_scratch_dir(records_df.sparkSession, "carts") as scratch_dir:
        conformed_df = materialize(conform(records_df, CART), scratch_dir)
        quarantine(conformed_df, staging)
        stage(conformed_df.filter(isnull("fault")), staging)
    return staging.read(CART.name)


def load_valid_files(records_df: DataFrame, staging: Staging) -> DataFrame:
    """Stage only the files with no invalid records or duplicate keys, and return the outcome for each file."""
    conformed_df = materialize(conform(records_df, CART))
    valid_df = conformed_df.filter(isnull("fault"))
    key_columns = ["data_date", *CART.key]
    duplicates_df = (
        valid_df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns, lit(_DUPLICATE_KEY_RULE).alias("_why"))
    )
    flagged_df = lookup(conformed_df, duplicates_df, key_columns, "left", skewed=True)
    violations_df = quarantine(
        flagged_df.withColumn("fault", coalesce("fault", "_why")), staging
    )

    accepted_df = anti_join(valid_df, _files(violations_df))
    existing_df = staging.read(CART.name)
    stage(accepted_df, staging)
    return _file_outcomes(conformed_df, violations_df, accepted_df, existing_df)


def validate_records(records_df: DataFrame, get_parent_keys: ParentKeys) -> DataFrame:
    """Conform the records, also setting ``fault`` on those that reference a product missing from staging."""
    (foreign_key,) = CART.foreign_keys
    conformed_df = conform(records_df, CART)
    parent_keys_df = (
        get_parent_keys(foreign_key.parent, conformed_df.select(*foreign_key.columns))
        .distinct()
        .withColumn("_known", lit(True))
    )
    joined_df = lookup(
        conformed_df,
        parent_keys_df,
        foreign_key.columns,
        "left",
        skewed=True,
        spread_nulls_by=["record_id"],
    )
    return joined_df.withColumn(
        "fault", coalesce("fault", when(isnull("_known"), foreign_key.name))
    ).drop("_known")


def quarantine(conformed_df: DataFrame, staging: Staging) -> DataFrame:
    """Quarantine and return the invalid records, replacing any from a previous load of the same files."""
    files_df = _files(conformed_df)
    invalid_df = conformed_df.filter(isnotnull("fault")).select(
        *BAD_RECORD_COLUMNS, *CART.key
    )
    staging.quarantine.replace_matching(BAD_RECORDS_TABLE, files_df, invalid_df)
    return semi_join(
        staging.quarantine.read(BAD_RECORDS_TABLE, near=files_df), files_df
    )


def stage(
    valid_df: DataFrame,
    staging: Staging,
    batch_id: str | None = None,
    as_of: date | None = None,
) -> UpsertCounts:
    """Deduplicate records by key, keeping the latest non-null value of each column, and upsert them into staging."""
    sort_key = struct("data_date", "record_id")
    latest_values = [
        max_by(name, when(isnotnull(name), sort_key)).alias(name)
        for name in CART.columns
        if name not in CART.key
    ]
    deduplicated_df = valid_df.groupBy(*CART.key).agg(
        *latest_values, F.min("data_date").alias("first_day")
    )
    with temporary_scratch_dir(valid_df.sparkSession, "carts") as scratch_dir:
        updates_df = materialize(deduplicated_df, scratch_dir)
        return staging.upsert(
            CART.name,
            updates_df,
            next_midnight("first_day"),
            batch_id,
            as_of,
            null_is_omitted=True,
        )


def _files(records_df: DataFrame) -> DataFrame:
    """Return the distinct source file dates. With one file per day, the result is always small enough to broadcast."""
    return broadcast(records_df.select("data_date").distinct())


def _file_outcomes(
    records_df: DataFrame,
    violations_df: DataFrame,
    accepted_df: DataFrame,
    existing_df: DataFrame,
) -> DataFrame:
    is_duplicate = col("fault") == _DUPLICATE_KEY_RULE
    row_counts_df = records_df.groupBy("data_date").agg(count("*").alias("batch_rows"))
    violation_counts_df = violations_df.groupBy("data_date").agg(
        count_if(~is_duplicate).alias("bad_records"),
        count_distinct(*CART.key).alias("repeated_keys"),
    )
    first_seen_df = accepted_df.groupBy(*CART.key).agg(
        F.min("data_date").alias("data_date")
    )
    insert_counts_df = (
        anti_join(first_seen_df, existing_df.select(*CART.key))
        .groupBy("data_date")
        .agg(count("*").alias("inserted"))
    )

    file_stats_df = (
        row_counts_df.join(violation_counts_df, "data_date", "left")
        .join(insert_counts_df, "data_date", "left")
        .fillna(0)
    )
    is_valid = col("bad_records") + col("repeated_keys") == 0
    return file_stats_df.select(
        "data_date",
        when(is_valid, "success").otherwise("failed").alias("status"),
        "batch_rows",
        "bad_records",
        "repeated_keys",
        "inserted",
        when(is_valid, col("batch_rows") - col("inserted"))
        .otherwise(0)
        .alias("updated"),
        (
            existing_df.agg(count("*")).scalar()
            + F.sum("inserted").over(Window.orderBy("data_date"))
        ).alias("rows_staged"),
    )
