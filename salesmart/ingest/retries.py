"""Retry quarantined rows, so that correcting a parent row releases the child rows rejected because of it."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnull, lit, rank, when, xxhash64

from salesmart.catalog import TABLES
from salesmart.ingest.staging import Staging
from salesmart.operators.bitsets import split_by_hash_filter
from salesmart.operators.joins import lookup
from salesmart.sources.extracts import ASSIGNMENT_TABLES, row_key
from salesmart.sources.tables import create_small_dataframe

_LOG_SUFFIX = "_retries"


def get_quarantined_rows(
    staging: Staging, name: str, incoming_df: DataFrame
) -> DataFrame:
    """Return a table's quarantined rows, flagged ``superseded`` if a newer version is incoming or already arrived."""
    key = TABLES[name].key
    id_columns = ["rowguid"] if name in ASSIGNMENT_TABLES else list(key)
    quarantined_df = staging.quarantine.read(name)
    staged_df, _ = split_by_hash_filter(
        staging.read_dated(name, near=quarantined_df.select(*key)),
        quarantined_df.select(*id_columns),
    )
    staged_dates = staged_df.groupBy(*id_columns).agg(
        F.max("data_date").alias("_staged_on")
    )
    incoming_ids = incoming_df.select(
        *id_columns, lit(True).alias("_arrived")
    ).distinct()
    # Rows with a null ID column are not versions of the same record, so partition them by a hash of the full row.
    null_id_hash = when(
        greatest(lit(False), *map(isnull, id_columns)),
        xxhash64(*quarantined_df.columns),
    )
    version_rank = rank().over(
        Window.partitionBy(*id_columns, null_id_hash).orderBy(
            desc("data_date"), desc("batch")
        )
    )
    is_superseded = greatest(
        col("_age") > 1, "_arrived", col("_staged_on") > col("data_date")
    )
    joined_df = lookup(
        lookup(
            quarantined_df.withColumn("_age", version_rank),
            incoming_ids,
            id_columns,
            "left",
        ),
        staged_dates,
        id_columns,
        "left",
    )
    return joined_df.select(*quarantined_df.columns, is_superseded.alias("superseded"))


def log_retries(
    staging: Staging,
    name: str,
    quarantined_df: DataFrame,
    rejected_df: DataFrame,
    batch_id: str,
) -> None:
    """Log whether each row from ``get_quarantined_rows`` was superseded, rejected again ('held') or released."""
    rejected_keys = rejected_df.select(
        row_key(name).alias("row_key"), lit(True).alias("held")
    ).distinct()
    retried_df = lookup(
        quarantined_df.select(row_key(name).alias("row_key"), "superseded"),
        rejected_keys,
        "row_key",
        "left",
    )
    outcome = (
        when(col("superseded"), "superseded")
        .when(col("held"), "held")
        .otherwise("released")
    )
    log_df = retried_df.select(
        lit(name).alias("table_name"), "row_key", outcome.alias("outcome")
    )
    staging.logs.replace(f"{name}{_LOG_SUFFIX}", log_df, batch_id)


def retry_outcomes(staging: Staging) -> DataFrame:
    """Return each quarantined row's outcome from its table's most recent retry."""
    log_dfs = [
        staging.logs.read(name)
        for name in staging.logs.names()
        if name.endswith(_LOG_SUFFIX)
    ]
    empty_df = create_small_dataframe(
        staging.logs.spark, [], "table_name string, row_key string, outcome string"
    )
    return reduce(DataFrame.union, log_dfs, empty_df)
