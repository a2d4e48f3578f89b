"""Surrogate key generation and key formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5

# Placeholder for nulls in a key hash. It matches dbt's, so keys stay valid in a migrated warehouse.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with hyphens."""
    parts = [
        coalesce(col(name).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return md5(concat_ws("-", *parts))


def format_key(*columns: str) -> Column:
    """Format the key columns as a human-readable, hyphen-separated string."""
    return concat_ws("-", *[col(name).cast("string") for name in columns])
